"""Find documents that hold passages of a benchmark.

A document is read as windows, each as long as a benchmark item in words. A
window is similar enough only if most of its word shingles belong to the item,
wherever they stand; running counts over the places of such shingles find all
windows with enough of them. These are held to the exact similarity, weighted
by how often each shingle occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, checkpointed, row_key, text_or_empty, with_key
from tidewatch.operators.events import evaluated_once

SHINGLE_WORDS = 5
SEPARATORS = r"[^\p{L}\p{N}]+"


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's five-word shingles in order: letters and digits in lower case, all else divides words.

    A text of fewer words has the one shingle that they make; without words there is none.
    """
    words = F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")
    hashed = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]),
    )
    # Bound to a variable, so that the words are split once and not for every shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(hashed(w))))


def shared_shingles(a: Column, b: Column) -> Column:
    """How many hashes two arrays share, repeats counted: the n-th occurrence of a hash meets only the other's n-th."""
    numbered = lambda hashes: F.transform(
        F.array(F.array_sort(hashes)), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h)))
    )[0]
    return F.size(F.array_intersect(numbered(a), numbered(b)))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs``: doc_id, item_id, start (shingle number) and similarity.

    One row per document and item, for the first of the most similar windows. A
    document shorter than the item is one window. Null and empty texts hold
    nothing and are held by nothing. Items that repeat a text are each reported;
    repeated documents give one row. Empty tables give none.
    """
    items = benchmark.select("item_id", shingle_hashes(text_or_empty()).alias("item")).where(F.size("item") > 0).distinct()
    items = checkpointed(items.select(F.struct("item_id", F.xxhash64("item").alias("version")).alias("item_key"), "item", F.size("item").alias("length")))
    known = checkpointed(items.select("item_key", "length", F.explode(F.array_distinct("item")).alias("hash")))
    shingles = docs.select("doc_id", F.xxhash64("text").alias("version"), shingle_hashes(text_or_empty()).alias("hashes"))
    # What a document has once is computed before its shingles are dealt out, not for each of them.
    shingles = evaluated_once(shingles.withColumn("total", F.size("hashes")))
    hits = shingles.select("doc_id", "version", "total", F.posexplode("hashes").alias("at", "hash")).join(
        broadcast_if_small(known), "hash"
    )
    width = F.least("length", "total")
    # Similar windows share at least this many shingles with the item.
    needed = F.ceil(least_similarity * (F.col("length") + width) / (1 + least_similarity) - 1e-9).cast("int")
    held = hits.groupBy("doc_id", "version", "total", "item_key", "length").agg(F.array_sort(F.collect_set(F.struct("at", "hash"))).alias("hits"))
    held = held.withColumns({"width": width, "needed": needed}).where(F.size("hits") >= F.col("needed"))
    # A window can start at its first hit without losing one, or as late as the text allows.
    start = lambda i: F.least(F.get("hits", i)["at"], F.col("total") - F.col("width"))
    places = F.sequence(F.lit(0), F.size("hits") - F.col("needed"))
    full = F.filter(places, lambda i: F.get("hits", i + F.col("needed") - 1)["at"] < start(i) + F.col("width"))
    windows = checkpointed(held.withColumn("place", F.explode(full)).select(
        "doc_id", "version", "item_key", "width", start(F.col("place")).alias("start"), F.slice("hits", F.col("place") + 1, F.col("width")).alias("hits")
    ))
    inside = F.transform(F.filter("hits", lambda h: h["at"] < F.col("start") + F.col("width")), lambda h: h["hash"])
    shared = windows.join(broadcast_if_small(items), "item_key").withColumn("shared", shared_shingles(inside, F.col("item")))
    similar = shared.withColumn("similarity", F.col("shared") / (F.col("width") + F.col("length") - F.col("shared"))).where(F.col("similarity") >= least_similarity)
    best = similar.groupBy("doc_id", "item_key.item_id").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.similarity"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` that hold no passage of ``benchmark``, whether or not they have a doc_id of their own."""
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    holders = checkpointed(found.select(F.col("doc_id").alias("key")).distinct())
    return with_key(docs).join(broadcast_if_small(holders), "key", "left_anti").select("doc.*")
