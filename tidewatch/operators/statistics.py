"""Statistical anomaly detection against per-entity baselines.

The fixed-threshold rules flag values outside static bands. This detector
learns, per entity and measure, the mean and standard deviation of a
baseline period of processed events, and flags events of the detection
window that lie at least ``z_threshold`` standard deviations away:

* readings: temperature, humidity and pressure per device;
* logs: latency per service;
* payments: amount per paying user.

An entity with fewer samples than ``min_samples`` is held to the baseline of
all entities with the same measure. A baseline that never changed has no
deviation to measure by: any other value is flagged, without a z-score.

Measures are turned into long rows by one ``inline``; the baseline is a
``groupBy`` with map-side combine (a hot device is combined per task), and
adaptive execution chooses how to join it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, to_datetime
from tidewatch.functions.text import float_text, money_text

# Measures with a baseline: (event type, entity column, measure column).
MEASURES = (
    ("iot_reading", "device_id", "temperature_c"),
    ("iot_reading", "device_id", "humidity_pct"),
    ("iot_reading", "device_id", "pressure_hpa"),
    ("app_log", "service", "latency_ms"),
    ("transaction", "user_id", "amount_usd"),
)


@dataclass(frozen=True)
class BaselineSettings:
    """Periods and limits of the statistical detector."""

    baseline_days: int = 30
    detect_hours: int = 24
    z_threshold: float = 3.0
    min_samples: int = 20


def _long(processed: DataFrame) -> DataFrame:
    measures = F.array(*[
        F.when(
            (F.col("event_type") == kind) & F.col(column).isNotNull() & F.col(entity).isNotNull(),
            F.struct(F.lit(column).alias("measure"), F.col(entity).alias("entity_id"),
                     F.col(column).cast("double").alias("value")),
        )
        for kind, entity, column in MEASURES
    ])
    return processed.select(
        "event_type", "event_time", "region", F.inline(F.array_compact(measures))
    )


def baselines(processed: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Mean, standard deviation, extremes and count per (event type, entity, measure) over [start, end)."""
    window = processed.where(
        (F.col("event_time") >= as_timestamp(start)) & (F.col("event_time") < as_timestamp(end))
    )
    value = F.col("value")
    return _long(window).groupBy("event_type", "entity_id", "measure").agg(
        F.avg(value).alias("mean"), F.coalesce(F.var_pop(value), F.lit(0.0)).alias("variance"),
        F.min(value).alias("low"), F.max(value).alias("high"), F.count(F.lit(1)).alias("n"),
    )


def _of_all_entities(base: DataFrame) -> DataFrame:
    """The baselines of all entities of a measure as one; has a row per measure."""
    weighted = lambda x: F.sum(F.col("n") * x) / F.sum("n")
    return base.groupBy("event_type", "measure").agg(
        weighted(F.col("mean")).alias("mean"),
        (weighted(F.col("variance") + F.col("mean") * F.col("mean")) - F.pow(weighted(F.col("mean")), F.lit(2))).alias("variance"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"),
    )


def statistical_anomalies(processed: DataFrame, as_of: datetime | str,
                          settings: BaselineSettings = BaselineSettings()) -> DataFrame:
    """Events of the detection window that stray from their entity's baseline."""
    clock = to_datetime(as_of)
    detect_start = clock - timedelta(hours=settings.detect_hours)
    base = baselines(processed, detect_start - timedelta(days=settings.baseline_days), detect_start)
    packed = lambda frame, name: frame.withColumn(name, F.struct("mean", "variance", "low", "high", "n")).drop(
        "mean", "variance", "low", "high", "n")
    recent = _long(processed.where(F.col("event_time") >= as_timestamp(detect_start)))
    joined = (
        recent.join(packed(base.where(F.col("n") >= settings.min_samples), "own"), ["event_type", "entity_id", "measure"], "left")
        .join(F.broadcast(packed(_of_all_entities(base), "common")), ["event_type", "measure"])
        .withColumn("base", F.coalesce("own", "common"))
    )
    constant = F.col("base.low") == F.col("base.high")
    scored = joined.select(
        "event_type", "entity_id", "event_time", "region", "measure", "value",
        F.when(constant, F.col("base.low")).otherwise(F.col("base.mean")).alias("baseline_mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.greatest("base.variance", F.lit(0.0)))).alias("baseline_std"),
        F.col("base.n").alias("baseline_count"), F.col("own").isNull().alias("common_baseline"),
    ).withColumn("z_score", F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_std"))).where(
        (F.abs("z_score") >= settings.z_threshold) | ((F.col("baseline_std") == 0) & (F.col("value") != F.col("baseline_mean")))
    )
    size = F.abs(F.col("z_score"))
    severity = (
        F.when(size.isNull(), "HIGH")
        .when(size >= settings.z_threshold * 2, "CRITICAL")
        .when(size >= settings.z_threshold * 5 / 3, "HIGH")
        .when(size >= settings.z_threshold * 4 / 3, "MEDIUM")
        .otherwise("LOW")
    )
    bound = F.when(
        F.col("z_score") > 0, F.col("baseline_mean") + settings.z_threshold * F.col("baseline_std")
    ).otherwise(F.col("baseline_mean") - settings.z_threshold * F.col("baseline_std"))
    description = F.concat(
        F.col("measure"), F.lit("="), float_text(F.col("value")), F.lit(" is "),
        F.when(size.isNull(), "unlike the constant value ").otherwise(
            F.concat(F.format_string("%.1f", size), F.lit(" standard deviations from the mean "))),
        money_text(F.col("baseline_mean")), F.lit(" of "), F.when(F.col("common_baseline"), "all").otherwise(F.col("entity_id")),
    )
    return scored.select(
        "event_type",
        "entity_id",
        F.col("event_time").alias("timestamp"),
        F.concat(F.lit("zscore:"), F.col("measure")).alias("anomaly_type"),
        severity.alias("severity"),
        description.alias("description"),
        F.col("value").alias("raw_value"),
        bound.alias("threshold"),
        F.coalesce(F.col("region"), F.lit("")).alias("region"),
        F.round("z_score", 3).alias("z_score"),
        "baseline_mean",
        "baseline_std",
        "baseline_count",
        "common_baseline",
    )
