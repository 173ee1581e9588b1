"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Equal fingerprints are folded into one first. Two fingerprints that differ in
at most ``distance`` of 64 bits agree on all but ``distance`` of any ``blocks``
blocks of bits, so every close pair meets in a bucket of some choice of
``blocks - distance`` equal blocks. Buckets are searched in pieces of bounded
size, each returning just enough links to hold its close fingerprints
together, and the links are contracted to components.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, checkpointed, row_key, text_or_empty, with_key
from tidewatch.llm.components import smallest_reachable

PIECE = 2048  # fingerprints of a bucket that are compared at once
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), HASHES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:], stops[at:at + HASHES_AT_ONCE], strict=False)),
            dtype="<u8",
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (counts * 2 > len(stops)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the ``bits`` of each document's fingerprint. A null text has no words."""

    @F.pandas_udf("long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", of_texts(text_or_empty()).alias("bits"))


def block_count(rows: int, distance: int) -> int:
    """Fewest blocks whose bucket keys have as many bits as it takes to number ``rows``, so that buckets stay small."""
    wanted = math.log2(max(rows, 2)) + 1
    return next((b for b in range(distance + 1, 17) if (b - distance) * (64 // b) >= wanted), 16)


def _bucket_keys(bits: Column, blocks: int, distance: int) -> Column:
    """For each choice of blocks that may be equal: its number and the bits in those blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    chosen = [sum(c) for c in itertools.combinations(masks, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(signed)
    ]))


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly those members that are linked by steps of at most ``distance`` bits."""
    links: list[tuple[int, int]] = []
    rest = np.unique(members)
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                links += [(int(one), int(x)) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def links(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` (bits) that keep every close pair connected."""
    keyed = prints.select("bits", _bucket_keys(F.col("bits"), blocks, distance).alias("bucket")).select("bits", "bucket.*")
    sizes = keyed.groupBy("choice", "key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("bits"), pieces).cast("int")
    pair = F.transform(F.sequence(F.lit(0), pieces - 1), lambda other: F.struct(F.least(own, other).alias("lo"), F.greatest(own, other).alias("hi")))
    tiles = keyed.join(sizes, ["choice", "key"]).select("choice", "key", "bits", F.explode(pair).alias("tile")).groupBy(
        "choice", "key", "tile"
    ).agg(F.collect_list("bits").alias("members"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def connect(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(m, dtype=np.int64), distance)] for m in buckets])

    return tiles.select(F.explode(connect("members")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, its fingerprint as 16 hex digits and component_id.

    A component holds the documents that reach each other by steps of at most
    ``distance`` bits; its id is the smallest doc_id in it. A null or empty text
    has the fingerprint zero and is linked like any other. A null doc_id gets
    its component like others; a component of null ids alone has a null id.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    found = links(distinct, distance, block_count(distinct.count(), distance))
    roots = smallest_reachable(found)
    groups = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(ids, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each component left, that with the smallest doc_id.

    Rows without a doc_id come last. Of rows that repeat both doc_id and text, any one stays.
    """
    groups = checkpointed(near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle_words, distance).select("doc_id", "component_id"))
    repeats = checkpointed(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key")).distinct())
    left = with_key(docs).join(broadcast_if_small(repeats), "key", "left_anti")
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("key")).count()
    twice = checkpointed(first.where("count > 1").select("key"))
    if not twice.isEmpty():
        small = broadcast_if_small(twice)
        left = left.join(small, "key", "left_anti").unionByName(left.join(small, "key", "left_semi").dropDuplicates(["key"]))
    return left.select("doc.*")
