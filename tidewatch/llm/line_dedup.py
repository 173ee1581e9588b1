"""Drop lines that an earlier document already holds.

Lines are compared by 128-bit hashes of their keys. The hashes are range
partitioned and sorted by document and position within a hash, so that the
first document of a line is met first and all later ones are dropped while
streaming by. A hash is dealt out in slices of documents, so that a line that
a third of the corpus shares is spread; the first documents of the slices,
a few per hash, are then compared with each other. Only positions leave this
step, as bitmaps of 64 lines per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import SPACE, ascii_lower, checkpointed, text_or_empty
from tidewatch.operators.events import evaluated_once

SLICES = 16


def _lines() -> Column:
    return F.split(text_or_empty(), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII white space stripped at both ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to drop: doc_id, version (hash of the text) and ``blocks``.

    ``blocks`` is an array of (block, bits); bit b of block k set means that
    line 64 k + b goes. Blocks without such a line, and documents without one,
    are absent. Keys shorter than ``min_chars`` code points are never dropped.
    """
    key = F.col("key")
    # The hash of a text is taken before its lines are dealt out, not once for each of them.
    hashed = evaluated_once(docs.select("doc_id", F.xxhash64(text_or_empty()).alias("version"), _lines().alias("lines")))
    lines = checkpointed(
        hashed.select("doc_id", "version", F.posexplode("lines").alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length(key) >= min_chars)
        .select("doc_id", "version", "position", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2"))
    )
    by_document = [F.col("doc_id").asc_nulls_last(), F.col("position")]
    streamed = (
        lines.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
        .repartitionByRange("h1", "h2", "slice")
        .withColumn("first_id", F.first("doc_id").over(Window.partitionBy("h1", "h2", "slice").orderBy(*by_document)))
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    slice_firsts = streamed.where(is_first).withColumn(
        "first_id", F.first("doc_id").over(Window.partitionBy("h1", "h2").orderBy(*by_document))
    )
    gone = streamed.where(~is_first).unionByName(slice_firsts.where(~is_first))
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        gone.groupBy("doc_id", "version", F.expr("position div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("block", "bits")).alias("blocks"))
    )


def _kept_lines(lines: Column, blocks: Column) -> Column:
    """The lines whose bit isn't set. The bitmap is laid out once, so that each line finds its bits directly."""
    size = F.floor((F.size(lines) + 63) / 64).cast("int")
    laid_out = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.coalesce(F.try_element_at(blocks, k), F.lit(0).cast("long")))
    stays = lambda bits: lambda _, i: F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 0
    return F.transform(F.array(F.struct(laid_out.alias("bits"), lines.alias("lines"))), lambda x: F.filter(x["lines"], stays(x["bits"])))[0]


def without_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with its text cut down to the lines that stay, plus n_lines (before) and n_dropped.

    A line stays in the smallest doc_id that holds it, with all its repeats
    there. Null text counts as one empty line. Rows that repeat a doc_id are
    one document as to which lines are its own; a null doc_id comes after all
    others. Other columns pass through, whatever their names; only n_lines and
    n_dropped are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = dropped_lines(docs, min_chars).select(F.struct("doc_id", "version").alias("of"), F.map_from_entries("blocks").alias("blocks"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.struct("doc_id", F.xxhash64(text_or_empty()).alias("version")).alias("key"))
    same = F.col("key.doc_id").eqNullSafe(F.col("of.doc_id")) & (F.col("key.version") == F.col("of.version"))
    text = text_or_empty("doc.text")
    lines = F.split(text, "\n", -1)
    kept = F.when(F.col("blocks").isNull(), text).otherwise(F.array_join(_kept_lines(lines, F.col("blocks")), "\n"))
    dropped = F.aggregate(F.map_values("blocks"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return rows.join(bitmaps, same, "left").select(
        *[kept.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in own],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
