"""Jobs that create, load, write and maintain the catalog tables.

Each job works on a :class:`~tidewatch.sources.tables.Warehouse`. The
``(spark, tables_dir)`` entry points build a fresh warehouse in a new folder
under the session's shared checkpoint folder, run the job against the
archive in ``tables_dir`` and return the resulting table as a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel

from tidewatch.functions.clock import as_timestamp, to_datetime
from tidewatch.operators import ingest, quality, rollups
from tidewatch.plans.jobs import ARCHIVE_AS_OF
from tidewatch.schemas import LAYOUTS, TABLES
from tidewatch.sources.archive import read_bus_messages, read_table, stored_tables
from tidewatch.sources.tables import Warehouse, hourly

_TABLE_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("day_partition", T.BooleanType()),
        T.StructField("cluster_rank", T.IntegerType()),
    ]
)


# -------------------------------------------------------------- definitions


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """One row per declared column of the four tables, as the catalog holds them."""
    rows = []
    for layout in TABLES:
        if not warehouse.exists(layout.name):
            continue
        props = warehouse.properties(layout.name)
        not_null = set(filter(None, props.get("tidewatch.not_null", "").split(",")))
        cluster = [c for c in props.get("tidewatch.cluster_by", "").split(",") if c]
        day_source = props.get("tidewatch.day_source")
        columns = [c for c in warehouse.spark.catalog.listColumns(warehouse.files(layout.name)) if not c.isPartition]
        for position, column in enumerate(columns, start=1):
            rank = cluster.index(column.name) + 1 if column.name in cluster else None
            rows.append((layout.name, position, column.name, column.dataType,
                         column.name not in not_null, column.name == day_source, rank))
    return warehouse.spark.createDataFrame(rows, _TABLE_REPORT)


def setup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create those of the four tables that ``tables_dir`` does not hold yet, and describe all four."""
    warehouse = Warehouse.fresh(spark, "setup")
    warehouse.create(existing=stored_tables(spark, tables_dir))
    return describe_tables(warehouse)


# -------------------------------------------------------------- loading


def load_archive(warehouse: Warehouse, spark: SparkSession, tables_dir: str, batch: str | Column = "archive",
                 names: Iterable[str] = tuple(t.name for t in TABLES)) -> None:
    """Copy stored tables of an archive folder, all four by default, into the warehouse tables."""
    for name in names:
        warehouse.replace_batch(name, read_table(spark, tables_dir, name), batch)


def partition_counts(warehouse: Warehouse) -> DataFrame:
    """Rows per table and day partition."""
    frames = [
        warehouse.spark.table(f"{warehouse.database}.{layout.name}")
        .groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layout.name).alias("table_name"), "day", "rows")
        for layout in TABLES
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def expire_partitions(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Load the archive, drop days past the 90-day retention, report remaining days."""
    warehouse = Warehouse.fresh(spark, "expire")
    warehouse.create()
    load_archive(warehouse, spark, tables_dir)
    warehouse.expire(as_of)
    return partition_counts(warehouse)


def merge_closed_days(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Merge what separate writes left in each past day of the four tables; rows and files per closed day.

    The archive is loaded as two deliveries, readings and all else.
    """
    warehouse = Warehouse.fresh(spark, "merge")
    warehouse.create()
    delivery = F.when(F.col("event_type") == "iot_reading", "readings").otherwise("others")
    load_archive(warehouse, spark, tables_dir, delivery)
    today = to_datetime(as_of).date()
    reports = []
    for layout in TABLES:
        warehouse.merge_days(layout.name, today)
        sizes = warehouse.day_sizes(layout.name).where(F.col("day") < F.lit(today))
        reports.append(sizes.select(F.lit(layout.name).alias("table_name"), "day", "rows", "files"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- repairs


def purge_copies(warehouse: Warehouse) -> None:
    """Remove the copies of stored processed events; days without copies are not rewritten."""
    days = [r.day for r in quality.days_with_copies(warehouse.table("processed_events")).collect()]
    if days:
        warehouse.rewrite_days("processed_events", days, quality.without_copies)


def purge_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the processed events, remove their copies in place and return the table."""
    warehouse = Warehouse.fresh(spark, "purge")
    warehouse.create()
    warehouse.append("processed_events", read_table(spark, tables_dir, "processed_events"))
    purge_copies(warehouse)
    return warehouse.table("processed_events")


def restore(warehouse: Warehouse, raw_events: DataFrame, set_aside: str) -> DataFrame:
    """Append the processed events that ``raw_events`` calls for and the table lacks; returns them.

    Valid audit rows that can't be decoded are written to ``set_aside``.
    """
    restaged = quality.restaged_audit(raw_events)
    ingest.quarantine(restaged).write.parquet(set_aside)
    batch = f"restored-{uuid.uuid4().hex[:12]}"
    warehouse.replace_batch("processed_events", quality.lost_events(restaged, warehouse.table("processed_events")), batch)
    stored = warehouse.spark.table(warehouse.qualified("processed_events"))
    return stored.where(F.col("batch") == batch).select(*LAYOUTS["processed_events"].columns)


def restore_lost_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the processed events and restore those that only the audit table still has."""
    warehouse = Warehouse.fresh(spark, "restore")
    warehouse.create()
    warehouse.append("processed_events", read_table(spark, tables_dir, "processed_events"))
    return restore(warehouse, read_table(spark, tables_dir, "raw_events"), f"{warehouse.location}/set_aside")


# -------------------------------------------------------------- ingestion


@dataclass
class IngestCounts:
    messages: int
    rejected: int
    audited: int
    processed: int


def backfill(warehouse: Warehouse, bus: DataFrame, clock: datetime | None = None,
             batch: str = "backfill") -> IngestCounts:
    """Re-ingest an archive of messages, replacing the days it touches.

    The audit rows replace their ingestion days in ``raw_events`` and the
    valid rows replace their event days in ``processed_events``; other days
    are left alone, so a rerun leaves the tables as they were apart from the
    ingestion clock. The staged batch is persisted so the two writes decode
    each message once.
    """
    stamp = as_timestamp(clock or datetime.now(timezone.utc))
    staged = ingest.stage_messages(bus, ingested_at=stamp).drop("data", "event").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = staged.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("reject_reason").isNull()).alias("audited"),
            F.count_if(F.coalesce(F.col("is_valid"), F.lit(False))).alias("processed"),
        ).first()
        warehouse.replace_days("raw_events", ingest.audit_rows(staged), batch)
        warehouse.replace_days("processed_events", ingest.processed_rows(staged), batch)
        return IngestCounts(*counts)
    finally:
        staged.unpersist()


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch re-ingestion of the whole message archive, returning the audit table."""
    warehouse = Warehouse.fresh(spark, "backfill")
    warehouse.create()
    backfill(warehouse, read_bus_messages(spark, tables_dir))
    return warehouse.table("raw_events")


# -------------------------------------------------------------- rollups


def compact_rollups(warehouse: Warehouse, days: list | None = None) -> None:
    """Keep only the latest version of every rollup key, rewriting only ``days`` (default all).

    Each key lives in one day, so the days are rewritten independently; readers
    see them change together (see :meth:`Warehouse.rewrite_days`).
    """
    warehouse.rewrite_days("hourly_aggregates", days, rollups.latest_rollups)


def rebuild_rollups(warehouse: Warehouse, processed: DataFrame) -> int:
    """Append the minute rollups of all ``processed`` rows to ``hourly_aggregates``; returns how many rows were written."""
    return warehouse.append("hourly_aggregates", rollups.rollup(processed))


def backfill_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild minute rollups of the whole processed history into ``hourly_aggregates``."""
    warehouse = Warehouse.fresh(spark, "rollups")
    warehouse.create()
    rebuild_rollups(warehouse, read_table(spark, tables_dir, "processed_events"))
    return warehouse.table("hourly_aggregates")


def refresh(warehouse: Warehouse, as_of: datetime, lookback_minutes: int = 2, whole: bool = False) -> bool:
    """The scheduled minute job: append new rollup versions, then compact the hours they touch.

    With ``whole``, the whole table is compacted, as a history needs once that
    was loaded with all its versions. Returns whether there were new versions;
    without, the table is not touched. A rerun with the same ``as_of`` appends
    the same versions, which compaction collapses, so it changes nothing.
    """
    clock = to_datetime(as_of)
    recent = warehouse.since("processed_events", rollups.refresh_since(clock, lookback_minutes))
    batch = f"refresh-{uuid.uuid4().hex[:12]}"
    new_rows = rollups.rollup(recent, computed_at=clock)
    warehouse.replace_batch("hourly_aggregates", new_rows, hourly(batch, F.col("window_start")))
    if not whole:
        return warehouse.rewrite_hours("hourly_aggregates", batch, "window_start", rollups.latest_rollups)
    appended = any(s["batch"].startswith(batch) for s in warehouse.partitions("hourly_aggregates"))
    if appended:
        compact_rollups(warehouse)
    return appended


def stored_refresh(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF,
                   lookback_minutes: int = 2) -> DataFrame:
    """Load the archive, run one refresh at ``as_of`` and return the rollup table."""
    warehouse = Warehouse.fresh(spark, "refresh")
    warehouse.create()
    load_archive(warehouse, spark, tables_dir, names=("processed_events", "hourly_aggregates"))
    refresh(warehouse, to_datetime(as_of), lookback_minutes, whole=True)
    return warehouse.table("hourly_aggregates")


def repaired_rollups(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """A refresh that looks 24 hours back and so recounts the minutes whose rows came late."""
    return stored_refresh(spark, tables_dir, as_of, lookback_minutes=24 * 60)


def compacted_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archive's rollup history, compact it in place and return the table."""
    warehouse = Warehouse.fresh(spark, "compact")
    warehouse.create()
    warehouse.append("hourly_aggregates", read_table(spark, tables_dir, "hourly_aggregates"))
    compact_rollups(warehouse)
    return warehouse.table("hourly_aggregates")
