"""Mix sources of documents to target weights by Pareto order sampling.

Every source gets a target in words. A target above the source's own size is
met by whole copies of all its documents plus a sample of them; the sample is
drawn by Pareto order sampling: each document gets a random number, its odds
are divided by the odds of the document's inclusion probability, and the
documents that rank lowest are taken until the missing words are reached. One
that is too long for what is still missing is passed over for those after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import WORD, broadcast_if_small, checkpointed, text_or_empty

# Ranks lie in (0, 1) and are first counted in this many steps a source, so that no task ranks a whole source.
STEPS = 1 << 16


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, sources by code point with null last.

    ``sources`` has one row per source; ranking them is done in one task.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1)))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` of each, in words.

    The targets add up to ``share`` times all sizes and are proportional to the
    weights, but none is above ``most`` times its source's size: what a source
    cannot take goes to the others by weight. Sources that fill up first come
    first in the order; the highest level a prefix of full sources leaves for
    the rest is the level of all that aren't full.
    """
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - earlier("cap")
    return (
        sources.withColumn("cap", cap)
        .withColumn("level", left / (F.sum("weight").over(everything) - earlier("weight")))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .drop("cap", "level")
    )


def _rank(seed: int) -> Column:
    """The Pareto rank of a document, its odds ratio r given as r / (1 + r): low ranks are taken first.

    The ratio is that of the odds of a random number to the odds of the
    document's inclusion probability, the latter times its preference.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    random_side = draw * (F.lit(1.0) - F.col("fraction"))
    return random_side / (random_side + (F.lit(1.0) - draw) * F.col("fraction") * F.col("_preference"))


class SourceMix:
    """How often each document of a corpus is taken so that its sources meet their targets.

    ``docs`` needs doc_id, source and text. ``weights`` are dealt to the sources
    in turn. ``preference`` is an optional column of positive factors on a
    document's odds of being sampled (1 where null).

    Null and empty texts have no words and are sampled like any other. A null
    source is a source of its own. Rows that repeat a doc_id share one random
    number, hence one decision. The draw depends on the seed and doc_id alone,
    so reruns agree. An empty corpus gives an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
        preference: Column | None = None, seed: int = 17,
    ) -> None:
        self.seed = seed
        factor = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
        self.preference = factor.alias("_preference")
        self.sizes = checkpointed(docs.select("doc_id", "source", _size(), self.preference))
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = source_targets(weights_in_turn(totals, weights), share, most)
        times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
        self.targets = checkpointed(
            targets.withColumn("copies", F.floor(times)).withColumn("fraction", times - F.floor(times))
        )
        self.cuts = checkpointed(self._cuts())

    def _ranked(self, docs: DataFrame, sources: DataFrame) -> DataFrame:
        joined = docs.join(
            broadcast_if_small(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")), "left",
        ).drop("_source")
        return joined.withColumn("_rank", _rank(self.seed)).withColumn(
            "_step", F.floor(F.col("_rank") * STEPS)
        )

    def _cuts(self) -> DataFrame:
        """Per source: the ``spans`` of ranks from which documents of at most a given size get one more copy, and the one that closes the gap.

        A span ends before the first document that is longer than what is then
        missing; the next one takes only what still fits. What is missing is
        halved by most spans, so they are few.
        """
        ranked = self._ranked(self.sizes, self.targets).where("fraction > 0")
        cuts = checkpointed(self.targets.where("fraction > 0").select(
            F.col("source").alias("_source"), F.lit(-1.0).alias("cut_rank"), (F.col("fraction") * F.col("source_size")).alias("gap"),
            F.array().cast("array<struct<after:double,upto:double,most:double>>").alias("spans"), F.lit(True).alias("open"),
        ))
        while not cuts.where("open").isEmpty():
            cuts = self._next_span(ranked, cuts)
        return self._closed(ranked, cuts)

    def _next_span(self, ranked: DataFrame, cuts: DataFrame) -> DataFrame:
        """``cuts`` with one more span for each source that is open, until nothing fits any more."""
        same = F.col("source").eqNullSafe(F.col("_source"))
        # Texts without words always fit; they are sampled with the first span alone.
        fitting = ranked.join(broadcast_if_small(cuts.where("open")), same).where(
            (F.col("_rank") > F.col("cut_rank")) & (F.col("size") <= F.col("gap")) & ((F.col("size") > 0) | (F.col("cut_rank") < 0))
        )
        so_far = Window.partitionBy("source").orderBy("_step")
        steps = fitting.groupBy("source", "_step", "gap").agg(F.sum("size").alias("words"), F.max("_rank").alias("last"))
        sums = steps.withColumn("reached", F.sum("words").over(so_far))
        whole = F.col("reached") <= F.col("gap")
        crossing = checkpointed(sums.groupBy(F.col("source").alias("_from")).agg(
            F.coalesce(F.max(F.when(whole, F.col("reached"))), F.lit(0)).alias("before"), F.max(F.when(whole, F.col("last"))).alias("before_rank"),
            F.min(F.when(~whole, F.col("_step"))).alias("cut_step"),
        ))
        near = fitting.join(
            broadcast_if_small(crossing), F.col("source").eqNullSafe(F.col("_from")) & (F.col("_step") == F.col("cut_step")),
        ).withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("_rank")))
        within = near.groupBy(F.col("source").alias("_near")).agg(
            F.max(F.when(whole, F.col("reached"))).alias("reached"), F.max(F.when(whole, F.col("_rank"))).alias("near_rank"),
            F.min(F.when(~whole, F.col("_rank"))).alias("too_long"),
        )
        ends = crossing.join(within, F.col("_from").eqNullSafe(F.col("_near")), "left").select(
            "_from", F.coalesce("reached", "before").alias("taken"), F.coalesce("near_rank", "before_rank", F.lit(-1.0)).alias("upto"), F.coalesce("too_long", "before_rank").alias("passed"),
        )
        more = F.col("open") & F.col("passed").isNotNull()
        span = F.struct(F.col("cut_rank").alias("after"), "upto", F.col("gap").alias("most"))
        return checkpointed(cuts.join(ends, F.col("_source").eqNullSafe(F.col("_from")), "left").select(
            "_source", F.when(more, F.col("passed")).otherwise(F.col("cut_rank")).alias("cut_rank"),
            F.when(more, F.col("gap") - F.col("taken")).otherwise(F.col("gap")).alias("gap"),
            F.when(more, F.array_append("spans", span)).otherwise(F.col("spans")).alias("spans"), more.alias("open"),
        ))

    def _closed(self, ranked: DataFrame, cuts: DataFrame) -> DataFrame:
        """``cuts`` with a closing document for each source where one that is too long still brings it nearer to its target."""
        same = F.col("source").eqNullSafe(F.col("_source"))
        off = F.abs(F.col("size") - F.col("gap"))
        best = (
            ranked.join(broadcast_if_small(cuts), same).where(~_spanned() & (off < F.col("gap")))
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "_rank", "doc_id")).alias("best"))
        )
        return checkpointed(cuts.join(best, same, "left").select(
            "_source", "spans", F.col("best.doc_id").alias("closing_id"),
        ))

    def _copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, source, size, _preference and any others) with source_size, target and ``copies``, 0 where left out."""
        limits = checkpointed(self.targets.join(self.cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "weight"))
        extra = F.coalesce(_sampled(), F.lit(False)).cast("long")
        return self._ranked(docs, limits.withColumnRenamed("copies", "_whole")).withColumn(
            "copies", F.col("_whole") + extra
        ).drop("_whole", "fraction", "spans", "closing_id", "_rank", "_step", "_preference")

    def plan(self) -> DataFrame:
        """One row per document: doc_id, source, size, source_size, target, copies and the words ``taken``."""
        return self._copies(self.sizes).withColumn("taken", F.col("copies") * F.col("size"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """``docs`` as the mix holds them: left out, once or repeated, numbered from 1 in ``copy``."""
        keyed = docs.select("doc_id", "source", _size(), self.preference, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
        numbers = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
        own = [F.col("_doc")[c].alias(c) for c in docs.columns if c != "copy"]
        return self._copies(keyed).where("copies > 0").select(*own, numbers)


def _size() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")


def _spanned() -> Column:
    """Whether a ranked document lies in a span of ranks and is short enough for it."""
    return F.exists("spans", lambda s: (F.col("_rank") > s["after"]) & (F.col("_rank") <= s["upto"]) & (F.col("size") <= s["most"]))


def _sampled() -> Column:
    """Whether a ranked document gets one copy more than all of its source; null where the source needs no sample."""
    return _spanned() | F.coalesce(F.col("doc_id") == F.col("closing_id"), F.lit(False))
