"""Streaming queries run over an archive folder until it is drained.

Each entry point replays the archived table as a file stream with
``availableNow`` (every file, in as many micro-batches as the source plans,
then stop), writing into a fresh warehouse under the session's shared
checkpoint folder, and returns the table the stream maintains.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import quality, rollups
from tidewatch.plans import dashboard
from tidewatch.plans.jobs import ARCHIVE_AS_OF
from tidewatch.sources.archive import read_table
from tidewatch.sources.tables import Warehouse, new_workspace
from tidewatch.streaming import queries

_DRAIN = {"availableNow": True}
_ALERT = "value string, severity string, anomaly_type string, event_type string"


def archive_source(tables_dir: str, name: str) -> str:
    """A file-stream source over one archived table.

    A file stream reads a folder; a one-file glob lets it read the single
    Parquet dataset of an archive folder without copying it.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    return path[:-1] + "[" + path[-1] + "]"


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the bus archive through streaming ingestion; returns the audit table."""
    warehouse = Warehouse.fresh(spark, "ingest_stream")
    warehouse.create()
    query = queries.start_ingestion(spark, archive_source(tables_dir, "bus_messages"), warehouse,
                                    f"{warehouse.location}/checkpoints/ingest", trigger=_DRAIN)
    query.awaitTermination()
    return warehouse.table("raw_events")


def anomaly_stream(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Drain the bus archive through streaming detection; returns the anomalies table."""
    warehouse = Warehouse.fresh(spark, "anomaly_stream")
    warehouse.create()
    query = queries.start_detection(spark, archive_source(tables_dir, "bus_messages"), warehouse,
                                    f"{warehouse.location}/checkpoints/detect",
                                    f"{warehouse.location}/alerts", clock=as_of, trigger=_DRAIN)
    query.awaitTermination()
    return warehouse.table("anomalies")


def quiet_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the anomalies through the publisher of one alert per entity, rule and ten minutes; returns the alerts sent."""
    folder = new_workspace(spark, "quiet-alerts")
    query = queries.start_quiet_alerts(spark, archive_source(tables_dir, "anomalies"), f"{folder}/alerts", f"{folder}/checkpoint", trigger=_DRAIN)
    query.awaitTermination()
    body = F.from_json("value", "entity_id string, timestamp timestamp")
    return spark.read.schema(_ALERT).json(f"{folder}/alerts").select(
        "event_type", body["entity_id"].alias("entity_id"), "anomaly_type", "severity",
        F.window(body["timestamp"], "10 minutes")["start"].alias("slot_start"), "value",
    )


def lost_write_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the audit and processed tables through the watch for lost writes; returns all losses.

    A drained table has no later rows to tell that the time of its last ones is
    over. So the drain goes on with one more row on each side, dated after all
    others, which is not reported itself.
    """
    folder = new_workspace(spark, "lost-writes")
    names = ("raw_events", "processed_events")

    def drain(*sources: str) -> None:
        queries.start_lost_write_watch(spark, *sources, f"{folder}/lost", f"{folder}/checkpoint", trigger=_DRAIN).awaitTermination()

    tables = [read_table(spark, tables_dir, name) for name in names]
    newest = [t.agg(F.max("ingested_at")).first()[0] for t in tables]
    drain(*[archive_source(tables_dir, name) for name in names])
    if all(newest):
        for name, table in zip(names, tables, strict=True):
            empty = {f.name: F.lit(None).cast(f.dataType) for f in table.schema}
            closing = empty | {"ingested_at": F.lit(max(newest) + timedelta(days=1)), "is_valid": F.lit(True), "raw_json": F.lit("")}
            spark.range(1).select(*[closing[c].alias(c) for c in table.columns]).write.parquet(f"{folder}/closing/{name}")
        drain(*[f"{folder}/closing/{name}" for name in names])
    return spark.read.parquet(f"{folder}/lost").select("event_id", "event_type", "message_id", "ingested_at")


def stream_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the bus archive through the streaming minute rollup; returns each minute's latest version."""
    warehouse = Warehouse.fresh(spark, "stream_rollups")
    warehouse.create()
    query = queries.start_rollups(spark, archive_source(tables_dir, "bus_messages"), warehouse,
                                  f"{warehouse.location}/checkpoints/rollups", trigger=_DRAIN)
    query.awaitTermination()
    return rollups.latest_rollups(warehouse.table("hourly_aggregates"))


def monitoring_run(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Drain the bus archive through the whole system; per event type, what the tables and the alerts then hold.

    The dashboard's panels as of ``as_of`` are answered from the stored tables
    and left beside them.
    """
    warehouse = Warehouse.fresh(spark, "monitoring")
    warehouse.create()
    alerts = f"{warehouse.location}/alerts"
    started = queries.start_monitoring(spark, archive_source(tables_dir, "bus_messages"), warehouse, alerts,
                                       clock=as_of, trigger=_DRAIN)
    for query in started:
        query.awaitTermination()
    dashboard.stored_panels(warehouse, as_of).write.parquet(f"{warehouse.location}/dashboard")
    return quality.activity(
        warehouse.table("raw_events"),
        warehouse.table("processed_events"),
        rollups.latest_rollups(warehouse.table("hourly_aggregates")),
        warehouse.table("anomalies"),
        spark.read.schema(_ALERT).json(alerts),
    )


def stream_ingestion_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the audit archive through the streaming ingestion counts; returns the result table."""
    warehouse = Warehouse.fresh(spark, "ingestion_health")
    result = f"{warehouse.location}/ingestion_health"
    query = queries.start_ingestion_health(spark, archive_source(tables_dir, "raw_events"), result,
                                           f"{warehouse.location}/checkpoints/health", trigger=_DRAIN)
    query.awaitTermination()
    return spark.read.parquet(result).select("minute", "event_type", "events", "invalid")
