"""Reports that tell what is wrong: silent devices, stale rollups, noisy alerts, outages.

Devices, services and users differ widely in how many rows they have. Where a
report looks at neighbouring rows of one of them, time is cut into slices
first, so that no task has to sort the whole history of a busy one: rows are
dealt by entity and slice, and rows that the next slice still looks back at
are copied into it as context.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, hour_start, minute_start, whole_seconds_between
from tidewatch.functions.exact import rounded_ratio
from tidewatch.operators.anomalies import ALERT_SEVERITIES, select_alerts
from tidewatch.operators.reports import since

# Severities from the mildest to the gravest.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
SLICE = timedelta(hours=1)


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def device_status(processed: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each device's last reading up to ``as_of`` and the whole seconds since.

    Readings dated later have a wrong clock and are ignored. Of readings at the
    same instant the one ingested last counts, then the one with the larger
    measures, NULL lowest. The last reading is a maximum, combined per task.
    """
    clock = as_timestamp(as_of)
    reading = F.struct(
        "event_time", "ingested_at", "temperature_c", "humidity_pct", "pressure_hpa", "battery_pct", "region"
    )
    return (
        processed.where((F.col("event_type") == "iot_reading") & (F.col("event_time") <= clock))
        .groupBy("device_id")
        .agg(F.max(reading).alias("last"))
        .select(
            "device_id", F.col("last.event_time").alias("last_seen"), "last.region", "last.temperature_c",
            "last.humidity_pct", "last.pressure_hpa", "last.battery_pct",
            whole_seconds_between(F.col("last.event_time"), clock).alias("silent_seconds"),
        )
    )


def rollup_freshness(stored_rollups: DataFrame, processed: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per event type: the newest rollup minute, the newest event and the whole minutes between them.

    Rows dated after ``as_of`` are ignored: one future-dated event would hide a
    stalled refresh.
    """
    clock = as_timestamp(as_of)
    nothing = F.lit(None).cast("timestamp")
    minutes = stored_rollups.where(F.col("window_start") <= clock).select(
        "event_type", F.col("window_start").alias("rollup"), nothing.alias("event")
    )
    events = processed.where(F.col("event_time") <= clock).select(
        "event_type", nothing.alias("rollup"), F.col("event_time").alias("event")
    )
    lag = whole_seconds_between(F.col("newest_rollup"), minute_start(F.col("newest_event")))
    return (
        minutes.unionByName(events)
        .groupBy("event_type")
        .agg(F.max("rollup").alias("newest_rollup"), F.max("event").alias("newest_event"))
        .withColumn("lag_minutes", (lag / 60).cast("bigint"))
    )


def alert_volume(anomalies: DataFrame, as_of: datetime | str, lookback_hours: float = 24) -> DataFrame:
    """HIGH and CRITICAL anomalies per UTC hour, event type and entity since ``as_of - lookback``."""
    recent = select_alerts(anomalies).where(F.col("timestamp") > as_timestamp(since(as_of, lookback_hours)))
    return recent.groupBy(hour_start(F.col("timestamp")).alias("hour"), "event_type", "entity_id").agg(
        F.count_if(F.col("severity") == "HIGH").alias("high"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count(F.lit(1)).alias("alerts"),
    )


def incidents(anomalies: DataFrame, gap: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Anomalies of one entity joined into incidents that a quiet time longer than ``gap`` ends.

    Anomalies in the same slice of length ``gap`` are never further apart than
    that, so slices are aggregated first, per task, and only one row per slice
    is put in order.
    """
    entity = ["event_type", "entity_id"]
    rank = F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")), F.lit(0))
    slices = anomalies.groupBy(*entity, F.floor(F.unix_micros("timestamp") / _micros(gap)).alias("slice")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("anomaly_type").alias("types"),
        F.max(rank).alias("rank"),
    )
    in_order = Window.partitionBy(*entity).orderBy("slice")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(quiet > _micros(gap), F.lit(True)).cast("int")
    return (
        slices.withColumn("begins", begins)
        .withColumn("incident", F.sum("begins").over(in_order))
        .groupBy(*entity, "incident")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("rows").alias("anomalies"),
            F.size(F.array_distinct(F.flatten(F.collect_set("types")))).cast("bigint").alias("anomaly_types"),
            F.get(F.array(*map(F.lit, SEVERITIES)), (F.max("rank") - 1).cast("int")).alias("peak_severity"),
        )
        .drop("incident")
    )


def incident_alerts(found: DataFrame, severities: tuple[str, ...] = ALERT_SEVERITIES) -> DataFrame:
    """One alert message per incident that peaks at one of ``severities``: a JSON body and routing attributes."""
    return found.where(F.col("peak_severity").isin(*severities)).select(
        F.to_json(F.struct(*found.columns), {"ignoreNullFields": "false"}).alias("value"),
        F.col("peak_severity").alias("severity"), "event_type",
    )


def _slice(micros: Column) -> Column:
    return F.floor(micros / _micros(SLICE))


def _with_context(rows: DataFrame, span: timedelta) -> DataFrame:
    """``rows`` (with ``at``, in microseconds) once per ``slice`` that holds them or looks back at them over ``span``."""
    return rows.withColumn("slice", F.explode(F.sequence(_slice(F.col("at")), _slice(F.col("at") + _micros(span)))))


def error_rate_windows(processed: DataFrame, span: timedelta = timedelta(seconds=60)) -> DataFrame:
    """A service's logs and errors in the ``span`` up to each instant at which it logged an ERROR.

    Counts per instant are summed up along a slice of time; a window's count is
    the sum up to its end less that up to its start.
    """
    instants = (
        processed.where(F.col("event_type") == "app_log")
        .groupBy("service", "event_time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("log_level") == "ERROR").alias("bad"))
        .withColumn("at", F.unix_micros("event_time"))
    )
    in_order = Window.partitionBy("service", "slice").orderBy("at")
    until = in_order.rangeBetween(Window.unboundedPreceding, 0)
    before = in_order.rangeBetween(Window.unboundedPreceding, -_micros(span))
    within = lambda column: F.sum(column).over(until) - F.coalesce(F.sum(column).over(before), F.lit(0))
    return (
        _with_context(instants, span)
        .select("service", "event_time", "at", "slice", "bad", within("n").alias("logs"), within("bad").alias("errors"))
        .where((F.col("slice") == _slice(F.col("at"))) & (F.col("bad") > 0))
        .select("service", "event_time", "logs", "errors",
                rounded_ratio(F.col("errors"), F.col("logs"), 2, 100).alias("error_rate_pct"))
    )


def declines_after_errors(processed: DataFrame, span: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Declined payments whose user met an application error at most ``span`` before, with the latest such error.

    Payments and errors are put in one order per user and slice of time
    instead of being joined, so a user with many of both costs no more than
    their rows.
    """
    named = processed.where(F.col("user_id") != "")
    errors = (
        named.where((F.col("event_type") == "app_log") & (F.col("log_level") == "ERROR"))
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("n"), F.max("service").alias("service"))
        .select("user_id", F.unix_micros("event_time").alias("at"), "n", F.struct("event_time", "service").alias("error"))
    )
    payments = named.where((F.col("event_type") == "transaction") & (F.col("status") == "declined")).select(
        "user_id", F.unix_micros("event_time").alias("at"),
        F.struct("transaction_id", "amount_usd", F.col("event_time").alias("declined_at")).alias("payment"),
    ).withColumn("slice", _slice(F.col("at")))
    in_order = Window.partitionBy("user_id", "slice").orderBy("at")
    until = in_order.rangeBetween(Window.unboundedPreceding, 0)
    before = in_order.rangeBetween(Window.unboundedPreceding, -_micros(span) - 1)
    return (
        _with_context(errors, span).unionByName(payments, allowMissingColumns=True)
        .select("user_id", "payment", F.max("error").over(until).alias("latest"),
                (F.sum("n").over(until) - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("errors"))
        .where(F.col("payment").isNotNull() & (F.col("errors") > 0))
        .select("payment.transaction_id", "user_id", "payment.amount_usd", "payment.declined_at", "errors",
                F.col("latest.event_time").alias("last_error_at"), "latest.service")
    )
