"""Refresh every dashboard panel in one job.

The panels read three tables: event counters from ``raw_events``, anomaly
counters, timeline, severity counts and table from ``anomalies``, and the
sensor, log and payment trends from the latest rollup versions. All panels
come back as one DataFrame of (panel, row) pairs, each row a JSON object, so
one Spark job computes the whole refresh. The anomaly timeline feeds three
panels and is computed once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import reports, rollups
from tidewatch.operators.events import evaluated_once
from tidewatch.plans.jobs import ARCHIVE_AS_OF
from tidewatch.sources.archive import read_table
from tidewatch.sources.tables import Warehouse


def _shared(frame: DataFrame) -> DataFrame:
    """The few rows of ``frame`` behind an exchange that all panels built on it reuse."""
    return evaluated_once(frame.repartition(1))


def panels(raw_events: DataFrame, anomalies: DataFrame, rollup_history: DataFrame,
           as_of: datetime | str, lookback_hours: float = 2,
           severities: tuple[str, ...] = ("HIGH", "CRITICAL")) -> dict[str, DataFrame]:
    """Every dashboard panel as its own DataFrame."""
    latest = rollups.latest_rollups(rollup_history)
    timeline = _shared(reports.anomaly_timeline(anomalies, as_of, lookback_hours, severities))
    trend = reports.transaction_trend(latest, as_of, lookback_hours)
    return {
        "event_kpis": reports.event_kpis(raw_events, as_of, lookback_hours),
        "anomaly_kpis": reports.anomaly_kpis(anomalies, as_of, lookback_hours),
        "iot_trend": reports.iot_trend(latest, as_of, lookback_hours),
        "log_trend": reports.log_trend(latest, as_of, lookback_hours),
        "transaction_trend": trend,
        "transactions_by_region": reports.transactions_by_region(trend),
        "anomaly_timeline": timeline,
        "severity_counts": reports.severity_counts(timeline),
        "anomaly_table": reports.anomaly_table(timeline),
    }


def refresh(raw_events: DataFrame, anomalies: DataFrame, rollup_history: DataFrame,
            as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """All panels as (panel, row) with each row a JSON object."""
    frames = [
        frame.select(F.lit(name).alias("panel"), F.to_json(F.struct(*frame.columns)).alias("row"))
        for name, frame in panels(raw_events, anomalies, rollup_history, as_of, lookback_hours).items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Every dashboard panel of the archive at ``as_of``."""
    return refresh(
        read_table(spark, tables_dir, "raw_events"),
        read_table(spark, tables_dir, "anomalies"),
        read_table(spark, tables_dir, "hourly_aggregates"),
        as_of,
    )


def stored_panels(warehouse: Warehouse, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Every dashboard panel from the stored tables; only the days of the lookback are read."""
    start = reports.since(as_of, lookback_hours)
    recent = [warehouse.since(name, start) for name in ("raw_events", "anomalies", "hourly_aggregates")]
    return refresh(*recent, as_of, lookback_hours)
