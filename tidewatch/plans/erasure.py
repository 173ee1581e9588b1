"""Erasing users from everything that is stored about them.

Tables that are filled again from the message archive would bring a user
back, so the archive is cleaned too. Only days that hold such rows are
rewritten, and their old files are dropped at once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.clock import utc_date
from tidewatch.functions.timeparse import parse_iso_timestamp
from tidewatch.operators import erasure
from tidewatch.operators.events import decode_text
from tidewatch.plans.warehouse import load_archive
from tidewatch.schemas import BUS_MESSAGES, LAYOUTS, TABLES
from tidewatch.sources.archive import read_bus_messages
from tidewatch.sources.tables import Warehouse

_REPORT = "table_name string, removed bigint, remaining bigint, unreadable bigint"


def archive_messages(warehouse: Warehouse, bus: DataFrame, batch: str = "archive") -> None:
    """Store bus messages by the day they were published; those without a readable time go to the first day of 1970."""
    published = F.coalesce(parse_iso_timestamp(F.col("publish_time")), F.timestamp_seconds(F.lit(0)))
    warehouse.replace_batch(BUS_MESSAGES.name, bus.withColumn("published_at", published), batch)


def _erase(warehouse: Warehouse, name: str, mark: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
    """Remove the rows of a table that ``mark`` marks as forgotten; returns how many went and how many are left."""
    day = utc_date(F.col(LAYOUTS[name].day_source)).alias("day")
    counts = mark(warehouse.table(name)).groupBy(day).agg(
        F.count_if("forgotten").alias("removed"), F.count_if(~F.col("forgotten")).alias("remaining")
    ).collect()
    days = [r.day for r in counts if r.removed]
    if days:
        warehouse.rewrite_days(name, days, lambda rows: mark(rows).where(~F.col("forgotten")).drop("forgotten"))
    # Also when nothing is left to remove: an earlier run may have stopped before this step.
    warehouse.drop_superseded(name)
    return sum(r.removed for r in counts), sum(r.remaining for r in counts)


def forget(warehouse: Warehouse, users: Collection[str]) -> DataFrame:
    """Erase ``users`` from the message archive, the audit, the processed events and the anomalies.

    Returns for each table how many rows were removed and remain, and how many
    remaining messages can't be decoded and so may still name a user. Rollups
    name no users and stay. Anomalies know only the payment, whose user the
    other tables tell; they go first, so that a run that stopped midway can
    simply be started again. Summaries and alerts kept elsewhere aren't touched.
    """
    messages, audit, processed = (warehouse.table(name) for name in ("bus_messages", "raw_events", "processed_events"))
    payments = erasure.payments_of(messages, audit, processed, users).checkpoint()
    marks = {
        "anomalies": lambda rows: erasure.mark_anomalies(rows, payments),
        "processed_events": lambda rows: erasure.mark_processed(rows, users),
        "raw_events": lambda rows: erasure.mark_audit(rows, users),
        "bus_messages": lambda rows: erasure.mark_messages(rows, users),
    }
    erased = {name: _erase(warehouse, name, mark) for name, mark in marks.items()}
    unreadable = warehouse.table("bus_messages").where(decode_text(F.col("data")).isNull()).count()
    rows = [(name, *counts, unreadable if name == "bus_messages" else 0) for name, counts in erased.items()]
    return warehouse.spark.createDataFrame(rows, _REPORT)


def forget_users(spark: SparkSession, tables_dir: str, users: Collection[str] = ("user-1", "user-2", "user-3")) -> DataFrame:
    """Load the archive, erase ``users`` from it and report what went from each table."""
    warehouse = Warehouse.fresh(spark, "forget")
    warehouse.create(tables=(*TABLES, BUS_MESSAGES))
    load_archive(warehouse, spark, tables_dir, names=("raw_events", "processed_events", "anomalies"))
    archive_messages(warehouse, read_bus_messages(spark, tables_dir))
    return forget(warehouse, users)
