"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the smallest of its component: ``node`` and that smallest ``root``.

    Alternates between pointing each node's larger neighbours at its smallest
    one and pointing each node and its smaller neighbours at the smallest of
    them. Each step keeps components connected and flattens them, and the work
    ends when all nodes point at a root, after a number of rounds that grows
    with the logarithm of the component size. Minima are combined before the
    shuffle, so a node with very many links is no burden.
    """
    pointers = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        now = pointers.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return pointers
        state = now
        both = pointers.unionByName(pointers.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        larger = checkpointed(larger)
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pointers = checkpointed(smaller.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct())
