"""Data-quality checks of the ingestion path.

These reconcile what arrived with what was stored: messages against rejected
and audited rows, valid audit rows against processed rows, and repeated
message bodies. Each is one or two aggregations; two-sided comparisons are a
tagged union followed by one ``groupBy`` rather than a join, so a hot key is
combined map-side and NULL keys match each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.clock import utc_date
from tidewatch.operators import ingest
from tidewatch.schemas import EVENT_TYPES, PROCESSED_EVENTS_COLUMNS


def ingestion_summary(staged: DataFrame) -> DataFrame:
    """One row: messages, rejected, audited, valid, invalid, distinct message ids."""
    rejected = F.col("reject_reason").isNotNull()
    return staged.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(~rejected).alias("audited"),
        F.count_if(~rejected & F.col("is_valid")).alias("valid_events"),
        F.count_if(~rejected & ~F.col("is_valid")).alias("invalid_events"),
        F.count_distinct("message_id").alias("distinct_message_ids"),
    )


def rejection_reasons(staged: DataFrame) -> DataFrame:
    """Refused messages per reject reason."""
    return (
        staged.where(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def duplicate_messages(bus: DataFrame) -> DataFrame:
    """Bodies in more than one message row: copies and distinct message ids.

    Grouping first by (body, id) and then by body keeps both levels
    map-side combinable, so a body repeated across a third of the archive is
    never shipped whole to one task.
    """
    per_id = bus.groupBy("data", "message_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("data")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_ids"))
        .where(F.col("copies") > 1)
        .select("data", F.col("copies").cast("bigint"), F.col("distinct_ids").cast("bigint"))
    )


def reconcile_audit_processed(raw_events: DataFrame, processed: DataFrame) -> DataFrame:
    """Valid audit rows against processed rows per UTC ingestion day and type."""
    audited = raw_events.where(F.col("is_valid") == F.lit(True)).select(
        utc_date(F.col("ingested_at")).alias("ingest_day"), "event_type",
        F.lit(1).alias("a"), F.lit(0).alias("p"),
    )
    stored = processed.select(
        utc_date(F.col("ingested_at")).alias("ingest_day"), "event_type",
        F.lit(0).alias("a"), F.lit(1).alias("p"),
    )
    return (
        audited.unionByName(stored)
        .groupBy("ingest_day", "event_type")
        .agg(F.sum("a").cast("bigint").alias("audited_valid"), F.sum("p").cast("bigint").alias("processed"))
        .select("ingest_day", "event_type", "audited_valid", "processed",
                (F.col("audited_valid") - F.col("processed")).alias("difference"))
    )


def without_copies(processed: DataFrame) -> DataFrame:
    """Processed events with one row of those that differ in ``ingested_at`` alone: the earliest."""
    event = [c for c in PROCESSED_EVENTS_COLUMNS if c != "ingested_at"]
    return processed.groupBy(*event).agg(F.min("ingested_at").alias("ingested_at")).select(*PROCESSED_EVENTS_COLUMNS)


def days_with_copies(processed: DataFrame) -> DataFrame:
    """UTC event days on which an event is stored more than once.

    Only hashes of the rows are shuffled. Should two events share both hashes,
    their day is listed without need.
    """
    event = [c for c in PROCESSED_EVENTS_COLUMNS if c != "ingested_at"]
    return (
        processed.groupBy(utc_date(F.col("event_time")).alias("day"), F.xxhash64(*event), F.xxhash64(F.lit(1), *event))
        .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("day").distinct()
    )


def restaged_audit(raw_events: DataFrame, *keep: Column) -> DataFrame:
    """The valid audit rows decoded again as ingestion decodes messages; their stored verdict is trusted.

    Further columns of the audit rows to ``keep`` come under new names.
    """
    # Spark breaks base64 into lines, which strict decoding refuses.
    data = F.translate(F.base64(F.col("raw_json").cast("binary")), "\r\n", "")
    bus = raw_events.where("is_valid").select(
        "message_id", F.lit("").alias("publish_time"), data.alias("data"),
        F.struct("event_type", "source").alias("attributes"), "ingested_at", *keep,
    )
    return ingest.stage_messages(bus, ingested_at=F.col("ingested_at")).withColumn("is_valid", F.lit(True))


def event_key(columns: list[Column]) -> Column:
    """128 bits that tell events apart by the given columns, NULLs by their place."""
    every = [*columns, *[c.isNull() for c in columns]]
    return F.concat_ws("-", F.xxhash64(*every), F.xxhash64(F.lit(1), *every))


def lost_events(restaged: DataFrame, processed: DataFrame) -> DataFrame:
    """Processed rows that the audit rows call for and ``processed`` lacks, each once with its earliest ingestion.

    Rows are compared in all columns but the ingestion time and pipeline
    version, in one aggregation over both sides, so NULLs match each other.
    """
    event = [c for c in PROCESSED_EVENTS_COLUMNS if c not in ("ingested_at", "pipeline_ver")]
    expected = ingest.processed_rows(restaged).select(*event, "ingested_at", F.lit(False).alias("stored"))
    stored = processed.select(*event, "ingested_at", F.lit(True).alias("stored"))
    return (
        expected.unionByName(stored).groupBy(*event)
        .agg(F.min("ingested_at").alias("ingested_at"), F.max("stored").alias("stored"))
        .where(~F.col("stored"))
        .withColumn("pipeline_ver", F.lit(ingest.PIPELINE_VERSION))
        .select(*PROCESSED_EVENTS_COLUMNS)
    )


def activity(raw_events: DataFrame, processed: DataFrame, latest: DataFrame, anomalies: DataFrame,
             alerts: DataFrame) -> DataFrame:
    """Per event type, what a run left: audited, invalid, processed, rolled_up, anomalies and alerts.

    ``latest`` holds the latest rollup versions, whose events are summed. A
    type without rows has zeros.
    """
    one = F.lit(1).cast("bigint")
    counted = {
        "audited": (raw_events, one),
        "invalid": (raw_events.where(~F.col("is_valid")), one),
        "processed": (processed, one),
        "rolled_up": (latest, F.col("event_count")),
        "anomalies": (anomalies, one),
        "alerts": (alerts, one),
    }
    tallies = [rows.select("event_type", F.lit(what).alias("what"), n.alias("n")) for what, (rows, n) in counted.items()]
    types = raw_events.sparkSession.createDataFrame([(t, None, 0) for t in EVENT_TYPES], "event_type string, what string, n bigint")
    table = reduce(DataFrame.unionByName, tallies, types).groupBy("event_type").pivot("what", list(counted)).agg(F.sum("n"))
    return table.na.fill(0)
