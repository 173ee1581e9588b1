"""Allow or block URLs by host and path rules, joined in one sorted sweep.

A host read from its end ("net.example.blog.") turns "this host and all its
subdomains" into a prefix, and a prefix into an interval of the sort order.
Intervals of hosts are nested or apart. So in a sweep over hosts and rules in
one order, the rules that can hold for a host are those on the stack of the
last rule passed: that rule and those it is nested in. The order is cut into
ranges that are swept side by side, each starting with the stack that the
ranges before it leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import ascii_lower, broadcast_if_small, checkpointed

AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; '' without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 2)


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each closed by a dot, so that a parent domain is a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Per host that has rules: its key and the rules of it and of all hosts it lies under, as ``stack``."""
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict"
    )
    own = checkpointed(rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(rule).alias("own")))
    labels = F.split(F.col("key"), r"\.", -1)
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))
    )
    parents = own.select(F.col("key").alias("above"), "own")
    return own.select("key", F.explode(above).alias("above")).join(parents, "above").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("stack")
    )


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each of the distinct ``hosts`` (host), the rules that hold for it whatever the path, as ``stack``.

    ``rules`` has host, path (a prefix) and verdict.
    """
    partitions = int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = hosts.select(host_key(F.col("host")).alias("key"), "host").withColumn("stack", F.lit(None)).unionByName(
        _rule_stacks(rules).withColumn("host", F.lit(None))
    )
    # Written down at once, so that a point keeps the range it was dealt to.
    ranged = checkpointed(points.repartitionByRange(partitions, "key").withColumn("range", F.spark_partition_id()))
    # One row a range: the stack that is left at its end, carried on over ranges without rules.
    ends = ranged.where("stack is not null").groupBy("range").agg(F.max_by("stack", "key").alias("end"))
    carried = ranged.select("range").distinct().join(ends, "range", "left").withColumn(
        "stack", F.last("end", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ).select("range", F.lit("").alias("key"), F.lit(None).alias("host"), "stack")
    # At equal keys a rule comes before the hosts.
    sweep = Window.partitionBy("range").orderBy("key", F.col("host").asc_nulls_first())
    active = F.last("stack", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    swept = ranged.unionByName(carried).withColumn("stack", active).where("host is not null")
    holds = lambda r: F.startswith(F.col("key"), host_key(F.substring_index(r["rule"], "/", 1)))
    return swept.select("host", F.filter("stack", holds).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the ``rule`` that decides and the ``verdict``.

    A rule holds for its host and all subdomains where the path starts with the
    rule's path (which begins with a slash); of several the longest decides.
    Without one, ``rule`` is null and the verdict is ``default``. A null url, or
    one without ``://``, has an empty host and path. Rules with a null in any
    column are ignored. Repeated pages are judged each; an empty rule table
    leaves all to the default.
    """
    rules = rules.select("host", "path", "verdict").dropna().withColumn("host", ascii_lower(F.col("host")))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stacks = checkpointed(host_rules(urls.select("host").distinct(), rules).where(F.size("stack") > 0))
    judged = urls.join(broadcast_if_small(stacks), "host", "left")
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return judged.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
