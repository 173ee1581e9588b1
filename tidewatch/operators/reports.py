"""Monitoring reports over the stored tables.

Each report is a ``DataFrame -> DataFrame`` function of the table it reads and
the report clock ``as_of``. Lookbacks have no upper bound, so future-dated
rows count, as they do on a live dashboard. Filters are plain column
predicates that Spark pushes into the Parquet scan (and, for day-partitioned
tables, :mod:`tidewatch.sources.tables` adds the partition predicate).
Grouped reports aggregate with map-side combine; top-k reports plan as
``TakeOrderedAndProject``, which keeps only k rows per task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, minute_start, to_datetime, utc_date, utc_hour, whole_seconds_between
from tidewatch.functions.exact import exact_mean_parts, exact_sum_parts, finish_mean, finish_sum, rounded_ratio
from tidewatch.functions.timeparse import parse_iso_timestamp
from tidewatch.operators.anomalies import ALERT_SEVERITIES
from tidewatch.operators.events import json_object, json_value
from tidewatch.schemas import ANOMALY_COLUMNS

# Columns used to break ties between anomalies with the same timestamp.
_ANOMALY_TIEBREAK = ("event_type", "entity_id", "anomaly_type", "severity", "description",
                     "raw_value", "threshold", "region")
TIMELINE_COLUMNS = ("timestamp", "event_type", "entity_id", "anomaly_type", "severity",
                    "description", "raw_value", "threshold")


def since(as_of: datetime | str, hours: float = 0, minutes: float = 0) -> datetime:
    """``as_of`` minus a lookback."""
    return to_datetime(as_of) - timedelta(hours=hours, minutes=minutes)


def _after(col: str, start: datetime, inclusive: bool) -> Column:
    bound = as_timestamp(start)
    return F.col(col) >= bound if inclusive else F.col(col) > bound


# ----------------------------------------------------------------- raw_events


def event_kpis(raw_events: DataFrame, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Audited events since ``as_of - lookback``: per type, invalid and total (one row)."""
    et = F.col("event_type")
    return raw_events.where(_after("ingested_at", since(as_of, lookback_hours), True)).agg(
        F.count_if(et == "iot_reading").alias("iot_events"),
        F.count_if(et == "app_log").alias("log_events"),
        F.count_if(et == "transaction").alias("txn_events"),
        F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid_events"),
        F.count(F.lit(1)).alias("total_events"),
    )


def ingestion_counts(raw_events: DataFrame) -> DataFrame:
    """Per UTC ingestion minute and type: events and invalid events."""
    return raw_events.groupBy(
        minute_start(F.col("ingested_at")).alias("minute"), "event_type"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid"),
    )


def ingestion_health(raw_events: DataFrame, as_of: datetime | str, lookback_hours: float = 1) -> DataFrame:
    """Last hour of ingestion per minute and type, newest minute first."""
    recent = raw_events.where(_after("ingested_at", since(as_of, lookback_hours), False))
    return ingestion_counts(recent).orderBy(F.col("minute").desc(), F.col("event_type").asc())


def ingestion_lag(raw_events: DataFrame, as_of: datetime | str, lookback_hours: float = 1) -> DataFrame:
    """Whole-second lag from event time to ingestion per type, valid events of the last hour."""
    # Only a JSON string member counts as the event timestamp.
    ts_member = F.try_variant_get(json_object(F.col("raw_json")), "$.timestamp", "variant")
    is_text = F.schema_of_variant(ts_member) == F.lit("STRING")
    parsed = F.when(is_text, parse_iso_timestamp(F.try_variant_get(ts_member, "$", "string")))
    lag = whole_seconds_between(parsed, F.col("ingested_at"))
    recent = raw_events.where(
        _after("ingested_at", since(as_of, lookback_hours), False) & (F.col("is_valid") == F.lit(True))
    )
    return recent.select("event_type", lag.alias("lag")).groupBy("event_type").agg(
        *exact_mean_parts(F.col("lag").cast("double"), "lag"),
        F.max("lag").alias("max_lag_seconds"),
    ).select("event_type", finish_mean("lag", 2).alias("avg_lag_seconds"), "max_lag_seconds")


def validation_error_summary(raw_events: DataFrame) -> DataFrame:
    """Audited rows per type and validation message (a row listing one twice counts once)."""
    parsed = json_value(F.col("errors"))
    is_text_array = F.schema_of_variant(parsed).isin("ARRAY<STRING>", "ARRAY<VOID>")
    arr = F.when(is_text_array, F.try_variant_get(parsed, "$", "array<string>"))
    return (
        raw_events.select("event_type", F.array_distinct(arr).alias("errs"))
        .where(F.col("errs").isNotNull())
        .select("event_type", F.explode("errs").alias("error"))
        .where(F.col("error").isNotNull())
        .groupBy("event_type", "error")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ----------------------------------------------------------- processed_events


def region_revenue(processed: DataFrame, as_of: datetime | str, lookback_hours: float = 1) -> DataFrame:
    """Per region over the last hour: payments, revenue, mean, declines and decline rate."""
    recent = processed.where(
        (F.col("event_type") == "transaction") & _after("event_time", since(as_of, lookback_hours), False)
    )
    return (
        recent.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            *exact_sum_parts(F.col("amount_usd"), "rev"),
            *exact_mean_parts(F.col("amount_usd"), "avg"),
            F.count_if(F.col("status") == "declined").alias("declines"),
        )
        .select(
            "region",
            "total_txns",
            finish_sum("rev", 2).alias("revenue_usd"),
            finish_mean("avg", 2).alias("avg_txn_usd"),
            "declines",
            rounded_ratio(F.col("declines"), F.col("total_txns"), 2, 100).alias("decline_rate_pct"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last())
    )


def service_error_rates(processed: DataFrame, as_of: datetime | str, lookback_hours: float = 1,
                        accuracy: int = 10000) -> DataFrame:
    """Per service over the last hour: error rate, mean and approximate p95 latency."""
    recent = processed.where(
        (F.col("event_type") == "app_log") & _after("event_time", since(as_of, lookback_hours), False)
    )
    return (
        recent.groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count_if(F.col("log_level") == "ERROR").alias("errors"),
            *exact_mean_parts(F.col("latency_ms").cast("double"), "lat"),
            F.percentile_approx(F.col("latency_ms"), 0.95, accuracy).alias("p95"),
        )
        .select(
            "service",
            "total_logs",
            "errors",
            rounded_ratio(F.col("errors"), F.col("total_logs"), 2, 100).alias("error_rate_pct"),
            finish_mean("lat", 1).alias("avg_latency_ms"),
            F.round(F.col("p95").cast("double"), 1).alias("p95_latency_ms"),
        )
        .orderBy(F.col("error_rate_pct").desc_nulls_last())
    )


def out_of_range_devices(processed: DataFrame, as_of: datetime | str, lookback_minutes: float = 30,
                         low: float = -10.0, high: float = 50.0) -> DataFrame:
    """Devices whose last-30-minute readings went above ``high`` or below ``low``, hottest first."""
    recent = processed.where(
        (F.col("event_type") == "iot_reading")
        & _after("event_time", since(as_of, minutes=lookback_minutes), False)
    )
    grouped = recent.groupBy("device_id").agg(
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        *exact_sum_parts(F.col("temperature_c"), "temp"),
        F.avg("temperature_c").alias("avg_dbl"),
        F.count(F.lit(1)).alias("readings"),
    )
    exact_avg = F.expr(
        "CASE WHEN temp__n = temp__nx AND temp__n > 0 AND temp__dec IS NOT NULL "
        "AND try_cast(temp__dec AS DECIMAL(38,20)) IS NOT NULL "
        "THEN CAST(CAST(temp__dec AS DECIMAL(38,20)) / temp__n AS DOUBLE) ELSE avg_dbl END"
    )
    return (
        grouped.where((F.col("max_temp") > high) | (F.col("min_temp") < low))
        .select("device_id", "min_temp", "max_temp", exact_avg.alias("avg_temp"), "readings")
        .orderBy(F.col("max_temp").desc_nulls_last())
    )


def late_events_report(processed: DataFrame, late_after_seconds: int = 120) -> DataFrame:
    """Per UTC event day and type: rows, late rows, future-dated rows and the largest delay."""
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return processed.groupBy(utc_date(F.col("event_time")).alias("event_day"), "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_micros > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.count_if(F.col("event_time") > F.col("ingested_at")).alias("future_rows"),
        F.max(whole_seconds_between(F.col("event_time"), F.col("ingested_at"))).alias("max_delay_seconds"),
    )


# ------------------------------------------------------------------ anomalies


def anomaly_kpis(anomalies: DataFrame, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Anomalies since ``as_of - lookback``: total and HIGH-or-worse (one row)."""
    return anomalies.where(_after("timestamp", since(as_of, lookback_hours), True)).agg(
        F.count(F.lit(1)).alias("total_anomalies"),
        F.count_if(F.col("severity").isin(*ALERT_SEVERITIES)).alias("high_anomalies"),
    )


def _newest_first() -> list[Column]:
    return [F.col("timestamp").desc()] + [F.col(c).asc_nulls_first() for c in _ANOMALY_TIEBREAK]


def anomaly_timeline(anomalies: DataFrame, as_of: datetime | str, lookback_hours: float = 2,
                     severities: tuple[str, ...] = ALERT_SEVERITIES, limit: int = 500) -> DataFrame:
    """Newest ``limit`` anomalies of the chosen severities in the lookback."""
    recent = anomalies.where(_after("timestamp", since(as_of, lookback_hours), True))
    if not severities:
        recent = recent.where(F.lit(False))
    else:
        recent = recent.where(F.col("severity").isin(*severities))
    return recent.orderBy(*_newest_first()).limit(limit).select(*TIMELINE_COLUMNS)


def anomaly_table(timeline: DataFrame, limit: int = 50) -> DataFrame:
    """First rows of the timeline, six columns, for the dashboard table."""
    shown = ("timestamp", "severity", "event_type", "entity_id", "anomaly_type", "description")
    ties = [F.col(c).asc_nulls_first() for c in _ANOMALY_TIEBREAK if c in shown]
    return timeline.orderBy(F.col("timestamp").desc(), *ties).limit(limit).select(*shown)


def severity_counts(timeline: DataFrame) -> DataFrame:
    """Counts by severity over the timeline rows, largest first."""
    return timeline.groupBy("severity").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc()
    )


def anomaly_heatmap(anomalies: DataFrame, as_of: datetime | str, lookback_hours: float = 24) -> DataFrame:
    """Anomalies of the last day by UTC hour of day, event type and anomaly type."""
    recent = anomalies.where(_after("timestamp", since(as_of, lookback_hours), False))
    return (
        recent.groupBy(utc_hour(F.col("timestamp")).alias("hour_of_day"), "event_type", "anomaly_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("hour_of_day").asc(), F.col("count").desc())
    )


def critical_today(anomalies: DataFrame, as_of: datetime | str) -> DataFrame:
    """CRITICAL anomalies on the UTC date of ``as_of``, newest first."""
    day = to_datetime(as_of).date()
    start = datetime(day.year, day.month, day.day, tzinfo=to_datetime(as_of).tzinfo)
    end = start + timedelta(days=1)
    return (
        anomalies.where(
            (F.col("severity") == "CRITICAL")
            & (F.col("timestamp") >= as_timestamp(start))
            & (F.col("timestamp") < as_timestamp(end))
        )
        .orderBy(*_newest_first())
        .select(*TIMELINE_COLUMNS)
    )


def recent_anomalies(anomalies: DataFrame, as_of: datetime | str, lookback_hours: float = 1,
                     limit: int = 50) -> DataFrame:
    """Newest ``limit`` anomalies of any severity in the last hour, all columns."""
    return (
        anomalies.where(_after("timestamp", since(as_of, lookback_hours), False))
        .orderBy(*_newest_first())
        .limit(limit)
        .select(*ANOMALY_COLUMNS)
    )


# ---------------------------------------------------------- hourly_aggregates


def _rollups_of(latest: DataFrame, event_type: str, start: datetime, inclusive: bool) -> DataFrame:
    return latest.where((F.col("event_type") == event_type) & _after("window_start", start, inclusive))


def iot_trend(latest: DataFrame, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Per-device minute series of mean temperature and humidity, oldest first."""
    return _rollups_of(latest, "iot_reading", since(as_of, lookback_hours), True).select(
        "window_start", F.col("entity_id").alias("device_id"), "avg_temperature_c",
        "avg_humidity_pct", "event_count",
    ).orderBy("window_start")


def log_trend(latest: DataFrame, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Per-service minute series of volume, errors, latency and error percentage, oldest first."""
    rate = F.try_divide(F.col("error_count").cast("double"), F.col("event_count").cast("double")) * 100
    return _rollups_of(latest, "app_log", since(as_of, lookback_hours), True).select(
        "window_start", F.col("entity_id").alias("service"), "event_count", "error_count",
        "avg_latency_ms", F.when(F.col("event_count") != 0, rate).alias("error_rate_pct"),
    ).orderBy("window_start")


def transaction_trend(latest: DataFrame, as_of: datetime | str, lookback_hours: float = 2) -> DataFrame:
    """Per-payment-method minute series of count, amount and declines, oldest first."""
    return _rollups_of(latest, "transaction", since(as_of, lookback_hours), True).select(
        "window_start", F.col("entity_id").alias("payment_method"), "txn_count", "total_amount_usd",
        F.col("error_count").alias("declined_count"), "region",
    ).orderBy("window_start")


def transactions_by_region(trend: DataFrame) -> DataFrame:
    """Payments per region from the payment minute series (NULL region left out)."""
    return trend.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("txn_count")
    )


def fleet_temperature(latest: DataFrame, as_of: datetime | str, lookback_hours: float = 6) -> DataFrame:
    """Per minute over the last six hours: unweighted fleet mean, min, max and readings."""
    rows = _rollups_of(latest, "iot_reading", since(as_of, lookback_hours), False)
    return (
        rows.groupBy("window_start")
        .agg(
            *exact_mean_parts(F.col("avg_temperature_c"), "avg"),
            F.min("min_temperature_c").alias("mn"),
            F.max("max_temperature_c").alias("mx"),
            F.sum("event_count").alias("total_readings"),
        )
        .select(
            "window_start",
            finish_mean("avg", 2).alias("fleet_avg_temp"),
            F.round("mn", 2).alias("fleet_min_temp"),
            F.round("mx", 2).alias("fleet_max_temp"),
            F.col("total_readings").cast("bigint"),
        )
        .orderBy("window_start")
    )


def temperature_trend(latest: DataFrame, as_of: datetime | str, lookback_hours: float = 1) -> DataFrame:
    """Last hour of per-device mean temperature per minute, oldest first."""
    return _rollups_of(latest, "iot_reading", since(as_of, lookback_hours), False).select(
        "window_start", "entity_id", "avg_temperature_c"
    ).orderBy("window_start")
