"""Batch jobs over a monitoring archive folder.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per table (``bus_messages``, ``raw_events``, ``processed_events``,
``anomalies``, ``hourly_aggregates``). Jobs return lazy DataFrames; nothing
is collected to the driver. Reports use ``as_of`` as their clock, which
defaults to the archive's reporting time so that reruns are reproducible;
pass another instant to report at a different time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.clock import to_datetime
from tidewatch.operators import anomalies as anomaly_ops
from tidewatch.operators import ingest, insights, patterns, quality, reports, rollups
from tidewatch.operators.events import decode, with_fields
from tidewatch.sources.archive import read_bus_messages, read_table
from tidewatch.sources.tables import new_workspace
from tidewatch.streaming.queries import publish

# Reporting clock of the monitoring archive: every report is "as of" this instant.
ARCHIVE_AS_OF = datetime(2026, 3, 15, 9, 30, 0, tzinfo=timezone.utc)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stage_messages(read_bus_messages(spark, tables_dir))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_fields(decode(read_bus_messages(spark, tables_dir)).where(F.col("event").isNotNull()))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.latest_rollups(read_table(spark, tables_dir, "hourly_aggregates"))


# ------------------------------------------------------------------ ingestion


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus messages whose body is strict base64 of a UTF-8 JSON object."""
    return ingest.decoded_messages(read_bus_messages(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus message ingestion refuses, with the first reason that applies."""
    return ingest.quarantine(_staged(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered validation errors and validity of every admitted message."""
    return ingest.validation_results(_staged(spark, tables_dir))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide processed row of every valid admitted message."""
    return ingest.processed_rows(_staged(spark, tables_dir))


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row of every admitted message, as ingestion stores it."""
    return ingest.audit_rows(_staged(spark, tables_dir))


def ingestion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, rejected, audited, valid, invalid and distinct message ids (one row)."""
    return quality.ingestion_summary(_staged(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages per reject reason."""
    return quality.rejection_reasons(_staged(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies delivered more than once, with copies and distinct message ids."""
    return quality.duplicate_messages(read_bus_messages(spark, tables_dir))


def message_region_revenue(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-region revenue of the last hour computed straight from bus messages."""
    payments = ingest.event_after("transaction", reports.since(as_of, hours=1))
    staged = ingest.stage_messages(read_bus_messages(spark, tables_dir), only=payments)
    return reports.region_revenue(ingest.processed_rows(staged), as_of)


def message_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute rollups of all three event types computed straight from bus messages."""
    return rollups.rollup(ingest.processed_rows(_staged(spark, tables_dir)))


# ------------------------------------------------------------------ detection


def detect_iot_thresholds(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Readings outside the normal bands, graded by distance."""
    return anomaly_ops.detect(_decoded(spark, tables_dir), as_of, event_types=("iot_reading",))


def detect_error_logs(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Every ERROR log as a HIGH anomaly."""
    return anomaly_ops.detect(_decoded(spark, tables_dir), as_of, event_types=("app_log",))


def detect_transaction_rules(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """High-value payments and payments to flagged merchants."""
    return anomaly_ops.detect(_decoded(spark, tables_dir), as_of, event_types=("transaction",))


def detect_anomalies(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """All anomaly rules over every decoded message, valid or not, in one pass."""
    return anomaly_ops.detect(_decoded(spark, tables_dir), as_of)


def redetect_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly rules reapplied to stored processed events."""
    return anomaly_ops.redetect(read_table(spark, tables_dir, "processed_events"))


def _limits(temperature: tuple[float, float], humidity: tuple[float, float], amount: float) -> tuple:
    return [("temperature_c", *temperature), ("humidity_pct", *humidity), ("pressure_hpa", 980.0, 1050.0)], amount, 10000.0


# Detection limits since the beginning and after each change.
LIMIT_HISTORY = (
    (1, None, *_limits((-10.0, 50.0), (10.0, 95.0), 2000.0)),
    (2, datetime(2026, 3, 1, tzinfo=timezone.utc), *_limits((-5.0, 45.0), (10.0, 95.0), 1500.0)),
    (3, datetime(2026, 3, 15, tzinfo=timezone.utc), *_limits((-5.0, 45.0), (15.0, 90.0), 2000.0)),
)


def rule_versions(spark: SparkSession, tables_dir: str, versions: tuple = LIMIT_HISTORY) -> DataFrame:
    """Anomalies of stored events by the detection limits that were valid at their time."""
    limits = spark.createDataFrame(list(versions), anomaly_ops.RULE_VERSION)
    return anomaly_ops.redetect_versions(read_table(spark, tables_dir, "processed_events"), limits)


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection limits proposed for each region from its history, beside today's."""
    return anomaly_ops.tuned_limits(read_table(spark, tables_dir, "processed_events"))


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish an alert for each stored HIGH and CRITICAL anomaly; returns the messages."""
    alerts = anomaly_ops.alert_messages(read_table(spark, tables_dir, "anomalies"))
    publish(alerts, new_workspace(spark, "alerts"), "stored")
    return alerts


# ------------------------------------------------------------ audit reports


def event_kpis(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Dashboard counters of audited events in the two-hour lookback."""
    return reports.event_kpis(read_table(spark, tables_dir, "raw_events"), as_of)


def ingestion_health(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-minute ingestion volume and invalid count per type over the last hour."""
    return reports.ingestion_health(read_table(spark, tables_dir, "raw_events"), as_of)


def ingestion_lag(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Mean and maximum whole-second ingestion lag per type over the last hour."""
    return reports.ingestion_lag(read_table(spark, tables_dir, "raw_events"), as_of)


def validation_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited rows per type and validation error message."""
    return reports.validation_error_summary(read_table(spark, tables_dir, "raw_events"))


def reconcile_audit_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid audit rows against stored processed rows per ingestion day and type."""
    return quality.reconcile_audit_processed(
        read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "processed_events")
    )


# --------------------------------------------------------- processed reports


def region_revenue(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-region payments, revenue, mean and decline rate over the last hour."""
    return reports.region_revenue(read_table(spark, tables_dir, "processed_events"), as_of)


def service_error_rates(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-service error rate, mean and p95 latency over the last hour."""
    return reports.service_error_rates(read_table(spark, tables_dir, "processed_events"), as_of)


def out_of_range_devices(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Devices with readings above 50 or below -10 degrees in the last 30 minutes."""
    return reports.out_of_range_devices(read_table(spark, tables_dir, "processed_events"), as_of)


def late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and future-dated processed events per event day and type."""
    return reports.late_events_report(read_table(spark, tables_dir, "processed_events"))


def device_status(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Last known state of every device and how long it has been silent."""
    return insights.device_status(read_table(spark, tables_dir, "processed_events"), as_of)


def error_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A service's error rate over the minute up to each of its ERROR logs."""
    return insights.error_rate_windows(read_table(spark, tables_dir, "processed_events"))


def declines_after_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined payments whose user met an application error in the ten minutes before."""
    return insights.declines_after_errors(read_table(spark, tables_dir, "processed_events"))


def error_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERROR logs grouped by messages that differ only in ids or numbers."""
    return patterns.error_templates(read_table(spark, tables_dir, "processed_events"))


def card_testing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large payments that follow several small ones by the same user within a day."""
    return patterns.card_testing(read_table(spark, tables_dir, "processed_events"))


def filled_trend(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """The fleet's mean temperature per minute, each device with its last known value."""
    return patterns.filled_trend(read_table(spark, tables_dir, "processed_events"), as_of)


def rollup_iot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute sensor rollup per region and device over all stored readings."""
    return rollups.rollup(read_table(spark, tables_dir, "processed_events"), event_types=("iot_reading",))


def rollup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute log rollup per region and service."""
    return rollups.rollup(read_table(spark, tables_dir, "processed_events"), event_types=("app_log",))


def rollup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute payment rollup per region and payment method."""
    return rollups.rollup(read_table(spark, tables_dir, "processed_events"), event_types=("transaction",))


def recomputed_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups of all three types over the whole processed history, one aggregation."""
    return rollups.rollup(read_table(spark, tables_dir, "processed_events"))


def rollup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute rollups whose event counts disagree with a fresh recomputation."""
    return rollups.drift(_latest(spark, tables_dir), recomputed_rollups(spark, tables_dir))


# --------------------------------------------------------- anomaly reports


def anomaly_kpis(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Dashboard counters of anomalies in the two-hour lookback."""
    return reports.anomaly_kpis(read_table(spark, tables_dir, "anomalies"), as_of)


def anomaly_timeline(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Newest 500 HIGH and CRITICAL anomalies of the two-hour lookback."""
    return reports.anomaly_timeline(read_table(spark, tables_dir, "anomalies"), as_of)


def anomaly_table(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """First 50 rows of the anomaly timeline, six columns."""
    return reports.anomaly_table(anomaly_timeline(spark, tables_dir, as_of))


def severity_counts(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Counts by severity over the anomaly timeline rows."""
    return reports.severity_counts(anomaly_timeline(spark, tables_dir, as_of))


def anomaly_heatmap(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Anomalies of the last 24 hours by hour of day, event type and anomaly type."""
    return reports.anomaly_heatmap(read_table(spark, tables_dir, "anomalies"), as_of)


def critical_today(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """CRITICAL anomalies of the current UTC day, newest first."""
    return reports.critical_today(read_table(spark, tables_dir, "anomalies"), as_of)


def recent_anomalies(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Newest 50 anomalies of the last hour, all columns."""
    return reports.recent_anomalies(read_table(spark, tables_dir, "anomalies"), as_of)


def alert_volume(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """HIGH and CRITICAL anomalies per hour and entity over the last day."""
    return insights.alert_volume(read_table(spark, tables_dir, "anomalies"), as_of)


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated anomalies of an entity joined into incidents; each grave one is published as one alert."""
    found = insights.incidents(read_table(spark, tables_dir, "anomalies"))
    publish(insights.incident_alerts(found), new_workspace(spark, "incident-alerts"), "incidents")
    return found


# ---------------------------------------------------------- rollup reports


def rollup_freshness(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per event type, how far the newest rollup minute lags behind the newest event."""
    return insights.rollup_freshness(
        read_table(spark, tables_dir, "hourly_aggregates"), read_table(spark, tables_dir, "processed_events"), as_of
    )


def latest_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every stored rollup row."""
    return _latest(spark, tables_dir)


def iot_trend(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-device minute series of mean temperature and humidity."""
    return reports.iot_trend(_latest(spark, tables_dir), as_of)


def log_trend(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-service minute series of volume, errors, latency and error percentage."""
    return reports.log_trend(_latest(spark, tables_dir), as_of)


def transaction_trend(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Per-payment-method minute series of count, amount and declines."""
    return reports.transaction_trend(_latest(spark, tables_dir), as_of)


def transactions_by_region(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Payments per region from the payment minute series."""
    return reports.transactions_by_region(transaction_trend(spark, tables_dir, as_of))


def fleet_temperature(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Fleet-wide per-minute temperature summary over the last six hours."""
    return reports.fleet_temperature(_latest(spark, tables_dir), as_of)


def temperature_trend(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Last hour of per-device mean temperature per minute."""
    return reports.temperature_trend(_latest(spark, tables_dir), as_of)


def refreshed_rollups(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF,
                      lookback_minutes: int = 2) -> DataFrame:
    """The rollup table after one minute refresh at ``as_of`` (not written back)."""
    return rollups.refresh(
        read_table(spark, tables_dir, "hourly_aggregates"),
        read_table(spark, tables_dir, "processed_events"),
        to_datetime(as_of),
        lookback_minutes,
    )


def replayed_rollups(spark: SparkSession, tables_dir: str, first: datetime | str = "2026-03-15T07:30:00+00:00",
                     last: datetime | str = ARCHIVE_AS_OF, lookback_minutes: int = 2) -> DataFrame:
    """The rollup table after a minute refresh at every whole minute from ``first`` to ``last``."""
    return rollups.replay_refreshes(
        read_table(spark, tables_dir, "hourly_aggregates"),
        read_table(spark, tables_dir, "processed_events"),
        to_datetime(first),
        to_datetime(last),
        lookback_minutes,
    )


def statistical_detection(spark: SparkSession, tables_dir: str, as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Events of the last day that stray from their entity's 30-day baseline."""
    from tidewatch.operators.statistics import statistical_anomalies

    return statistical_anomalies(read_table(spark, tables_dir, "processed_events"), as_of)
