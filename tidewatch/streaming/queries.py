"""Streaming ingestion, detection, rollups and ingestion health."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark import StorageLevel

from tidewatch.functions.clock import as_timestamp, minute_start
from tidewatch.operators import anomalies as anomaly_ops
from tidewatch.operators import quality, reports, rollups
from tidewatch.operators.events import decode, with_fields
from tidewatch.schemas import ENVELOPE, HOURLY_AGGREGATES, LAYOUTS
from tidewatch.sources.changes import RollupChanges
from tidewatch.sources.tables import Warehouse

FILES_PER_BATCH = 1000  # what a micro-batch reads at most, so that a backlog comes in bounded pieces
FILE_FORMATS = ("json", "parquet", "orc")

def _start(stream: DataFrame, name: str, checkpoint: str, handler, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def batch_tag(kind: str, batch_id: int) -> str:
    """Partition value naming the micro-batch that wrote some files."""
    return f"{kind}-{batch_id:012d}"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state on the executors' disks, not in their memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def bus_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Bus envelopes arriving as Parquet files under ``source`` (a folder or a file glob)."""
    return spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def start_detection(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                    alert_target: str, alert_format: str = "json", clock: datetime | Column | None = None,
                    trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_BATCH,
                    alert_options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Continuously detect anomalies, store them and publish HIGH and CRITICAL alerts.

    Independent of ingestion: its own source read and checkpoint. A failed
    write or publish fails the batch, which Spark then replays; writes to
    tables and files replace the batch's own partitions, so a replay adds
    nothing. See :func:`publish` for where alerts can go.
    """
    stream = bus_stream(spark, source, max_files_per_trigger).withColumn("_clock", F.current_timestamp())
    stamp = F.col("_clock") if clock is None else as_timestamp(clock)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fields = with_fields(decode(batch).where(F.col("event").isNotNull()))
        found = anomaly_ops.detect(fields, stamp).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = batch_tag("detect", batch_id)
            warehouse.replace_batch("anomalies", found, tag)
            publish(anomaly_ops.alert_messages(found), alert_target, tag, alert_format, alert_options)
        finally:
            found.unpersist()

    return _start(stream, "anomaly_stream", checkpoint, write_batch, trigger)


def publish(alerts: DataFrame, target: str, tag: str, fmt: str = "json",
            options: Mapping[str, str] | None = None) -> None:
    """Write alert messages (body plus severity, anomaly_type and event_type attributes) to files or a message bus.

    With a file format, ``target`` is a folder in which ``tag`` names the part
    that a repeated call replaces. Any other ``fmt`` is a bus connector such as
    ``kafka``, ``target`` its topic and ``options`` its settings; the attributes
    travel as headers, and a replayed batch sends its alerts again.
    """
    if fmt in FILE_FORMATS:
        (
            alerts.withColumn("batch", F.lit(tag))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**(options or {}))
            .partitionBy("batch")
            .format(fmt)
            .save(target)
        )
        return
    attributes = [c for c in alerts.columns if c != "value"]
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("binary").alias("value")) for c in attributes])
    sender = alerts.select("value", headers.alias("headers")).write.format(fmt).mode("append")
    sender.option("includeHeaders", "true").option("topic", target).options(**(options or {})).save()


def start_quiet_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, alert_format: str = "json",
                       slot_minutes: int = 10, forget_after: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH, alert_options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Publish grave anomalies as they arrive, but one alert per entity, rule, severity and time slot.

    The first row of a slot, however late, is published at once. The state on
    the executors' disks holds a key for each alert ever sent; with
    ``forget_after`` (such as ``100 days``) rows older than that are ignored and
    their keys go.
    """
    stored = spark.readStream.schema(LAYOUTS["anomalies"].read_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    grave = anomaly_ops.select_alerts(stored)
    if forget_after:
        grave = grave.withWatermark("timestamp", forget_after)
    slot = F.window("timestamp", f"{int(slot_minutes)} minutes")
    first = grave.withColumn("slot", slot).dropDuplicates(["event_type", "entity_id", "anomaly_type", "severity", "slot"])

    def send(batch: DataFrame, batch_id: int) -> None:
        publish(anomaly_ops.alert_messages(batch), target, batch_tag("quiet", batch_id), alert_format, alert_options)

    with state_on_disk(spark):
        return _start(first, "quiet_alerts", checkpoint, send, trigger)


def start_ingestion_health(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per-minute ingestion counts per event type, kept current from the audit table as a stream.

    No watermark: no row is dropped as late. The state holds one row per
    minute and type; each trigger writes the complete result over the
    previous one, and a restart resumes from the checkpointed state.
    """
    audit = spark.readStream.schema(LAYOUTS["raw_events"].read_schema).parquet(source)
    counts = reports.ingestion_counts(audit)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(counts, "stream_ingestion_health", checkpoint, write_batch, trigger,
                  output_mode="complete")
