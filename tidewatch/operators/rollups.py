"""One-minute rollups of processed events, and their version history.

All three event types roll up in a single aggregation keyed by type, UTC
minute, region and a per-type entity (device, service or payment method).
Spark plans it as partial aggregation before the shuffle, so a hot device or
a busy minute is combined map-side and never lands whole on one task. The
other types' measures stay NULL, never 0.

The stored table is an append-only history of versions; :func:`latest_rollups`
keeps the newest version per key. It is a plain ``max(struct(...))``
aggregation, again with map-side combine, rather than a window sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, minute_start
from tidewatch.functions.exact import (
    exact_mean_parts,
    exact_sum_parts,
    finish_mean,
    finish_sum,
)
from tidewatch.schemas import EVENT_TYPES, ROLLUP_COLUMNS, ROLLUP_KEY, ROLLUP_MEASURES

# Entity column of each event type's rollup.
ROLLUP_ENTITY = {
    "iot_reading": "device_id",
    "app_log": "service",
    "transaction": "payment_method",
}


def _only(kind: str, value: Column) -> Column:
    return F.when(F.col("event_type") == F.lit(kind), value)


def rollup(processed: DataFrame, computed_at: datetime | str | Column | None = None,
           event_types: tuple[str, ...] = EVENT_TYPES, streaming: bool = False) -> DataFrame:
    """The 15-column minute rollup of ``processed_events`` rows.

    One row per (event_type, minute of event_time, region, entity); NULL
    region or entity form their own groups. Means, extremes and sums are exact
    and rounded to 2 places half away from zero. With ``streaming`` the minute
    is Spark's tumbling ``window``, so that a watermark can retire its state.
    """
    stamp = F.current_timestamp() if computed_at is None else as_timestamp(computed_at)
    entity = F.coalesce(*[_only(t, F.col(c)) for t, c in ROLLUP_ENTITY.items() if t in event_types]) \
        if event_types else F.lit(None).cast("string")
    is_iot = F.col("event_type") == "iot_reading"
    is_log = F.col("event_type") == "app_log"
    is_txn = F.col("event_type") == "transaction"
    temperature = F.when(is_iot, F.col("temperature_c"))
    grouped = (
        processed.where(F.col("event_type").isin(*event_types))
        .select(
            "event_type",
            (F.window("event_time", "1 minute") if streaming else minute_start(F.col("event_time")))
            .alias("window_start"),
            "region",
            entity.alias("entity_id"),
            temperature.alias("temperature_c"),
            F.when(is_iot, F.col("humidity_pct")).alias("humidity_pct"),
            F.when(is_iot, F.col("pressure_hpa")).alias("pressure_hpa"),
            F.when(is_log, F.col("latency_ms").cast("double")).alias("latency_ms"),
            F.when(is_txn, F.col("amount_usd")).alias("amount_usd"),
            (is_log & (F.col("log_level") == "ERROR")).alias("is_error"),
            (is_txn & (F.col("status") == "declined")).alias("is_decline"),
        )
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            *exact_mean_parts(F.col("temperature_c"), "temp"),
            F.min("temperature_c").alias("min_t"),
            F.max("temperature_c").alias("max_t"),
            *exact_mean_parts(F.col("humidity_pct"), "hum"),
            *exact_mean_parts(F.col("pressure_hpa"), "pres"),
            F.count_if(F.coalesce(F.col("is_error"), F.lit(False))).alias("errors"),
            F.count_if(F.coalesce(F.col("is_decline"), F.lit(False))).alias("declines"),
            *exact_mean_parts(F.col("latency_ms"), "lat"),
            *exact_sum_parts(F.col("amount_usd"), "amt"),
        )
    )
    if streaming:
        grouped = grouped.withColumn("window_start", F.col("window_start.start"))
    et = F.col("event_type")
    return grouped.select(
        *ROLLUP_KEY,
        "event_count",
        F.when(et == "iot_reading", finish_mean("temp", 2)).alias("avg_temperature_c"),
        F.when(et == "iot_reading", F.round("min_t", 2)).alias("min_temperature_c"),
        F.when(et == "iot_reading", F.round("max_t", 2)).alias("max_temperature_c"),
        F.when(et == "iot_reading", finish_mean("hum", 2)).alias("avg_humidity_pct"),
        F.when(et == "iot_reading", finish_mean("pres", 2)).alias("avg_pressure_hpa"),
        F.when(et == "app_log", F.col("errors"))
        .when(et == "transaction", F.col("declines"))
        .cast("bigint")
        .alias("error_count"),
        F.when(et == "app_log", finish_mean("lat", 2)).alias("avg_latency_ms"),
        F.when(et == "transaction", finish_sum("amt", 2)).alias("total_amount_usd"),
        F.when(et == "transaction", F.col("event_count")).cast("bigint").alias("txn_count"),
        stamp.alias("computed_at"),
    ).select(*ROLLUP_COLUMNS)


def rollup_key() -> list[Column]:
    """The columns of :data:`ROLLUP_KEY` as expressions over processed events."""
    entity = F.coalesce(*[_only(t, F.col(c)) for t, c in ROLLUP_ENTITY.items()])
    return [F.col("event_type"), minute_start(F.col("event_time")).alias("window_start"), F.col("region"), entity.alias("entity_id")]


def touched_rollups(processed: DataFrame, touched: DataFrame, computed_at: datetime | str | Column | None = None) -> DataFrame:
    """Rollups of the keys in ``touched`` alone, each over all of its ``processed`` rows. NULLs match each other."""
    events = processed.where(F.col("event_type").isin(*EVENT_TYPES)).select("*", F.struct(*rollup_key()).alias("_key"))
    keys = touched.select(*[F.col(c).alias(f"_{c}") for c in ROLLUP_KEY])
    same = [F.col(f"_key.{c}").eqNullSafe(F.col(f"_{c}")) for c in ("region", "entity_id")]
    same += [F.col(f"_key.{c}") == F.col(f"_{c}") for c in ("event_type", "window_start")]
    return rollup(events.join(keys, same, "left_semi").drop("_key"), computed_at)


def latest_rollups(history: DataFrame) -> DataFrame:
    """Newest version of every rollup key, all history kept.

    Versions are ordered by ``computed_at``, then ``event_count``, then the
    measure columns in order with NULL lowest; exact repeats collapse. Running
    it on its own output changes nothing.
    """
    order = ["computed_at", *ROLLUP_MEASURES]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return history.groupBy(*ROLLUP_KEY).agg(best).select(
        *ROLLUP_KEY, *[F.col(f"_best.{c}").alias(c) for c in order]
    ).select(*ROLLUP_COLUMNS)


def refresh_since(as_of: datetime, lookback_minutes: int) -> datetime:
    """Start of the refresh lookback: ``as_of`` minus the lookback, floored to the minute.

    Flooring keeps the oldest recomputed minute whole, so a refresh never
    replaces a complete minute with one computed from part of its rows.
    """
    start = as_of - timedelta(minutes=lookback_minutes)
    return start.replace(second=0, microsecond=0)


def refresh_rows(processed: DataFrame, as_of: datetime, lookback_minutes: int) -> DataFrame:
    """New rollup versions of one refresh: minutes from the floored lookback on, stamped ``as_of``."""
    start = refresh_since(as_of, lookback_minutes)
    recent = processed.where(F.col("event_time") >= as_timestamp(start))
    return rollup(recent, computed_at=as_of)


def refresh(stored: DataFrame, processed: DataFrame, as_of: datetime, lookback_minutes: int = 2) -> DataFrame:
    """The rollup table after one refresh: the stored history plus new versions, latest kept.

    When the lookback holds no processed rows nothing is appended and the
    stored table is returned unchanged.
    """
    new_rows = refresh_rows(processed, as_of, lookback_minutes)
    if new_rows.isEmpty():
        return stored.select(*ROLLUP_COLUMNS)
    return latest_rollups(stored.select(*ROLLUP_COLUMNS).unionByName(new_rows))


def replay_rows(processed: DataFrame, first: datetime, last: datetime, lookback_minutes: int) -> DataFrame:
    """The winning new versions of refreshes at every whole minute from ``first`` to ``last``.

    A refresh at ``t`` recomputes the minutes from ``t - lookback`` on. A
    minute ``m`` is therefore last recomputed, from all of its rows, by the
    refresh at ``min(last, m + lookback)``; earlier refreshes of it lose to
    that version in :func:`latest_rollups`. So one aggregation over the rows
    from ``first - lookback`` on, stamped per minute, gives the same final
    table as running every refresh in turn.
    """
    for t in (first, last):
        if t.second or t.microsecond:
            raise ValueError("refresh clocks must fall on whole minutes")
    if last < first:
        raise ValueError("last refresh precedes the first")
    start = first - timedelta(minutes=lookback_minutes)
    recent = processed.where(F.col("event_time") >= as_timestamp(start))
    stamp = F.least(
        as_timestamp(last),
        F.col("window_start") + F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES"),
    )
    return rollup(recent, computed_at=stamp)


def replay_refreshes(stored: DataFrame, processed: DataFrame, first: datetime, last: datetime,
                     lookback_minutes: int = 2) -> DataFrame:
    """The rollup table after a refresh at every whole minute from ``first`` to ``last``."""
    new_rows = replay_rows(processed, first, last, lookback_minutes)
    if new_rows.isEmpty():
        return stored.select(*ROLLUP_COLUMNS)
    return latest_rollups(stored.select(*ROLLUP_COLUMNS).unionByName(new_rows))


def drift(stored_latest: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys whose stored and recomputed event counts differ, one side missing included.

    A union and one aggregation (no join): NULL keys match NULL keys and a hot
    key is combined map-side.
    """
    stored = stored_latest.select(*ROLLUP_KEY, F.col("event_count").alias("s"), F.lit(None).cast("bigint").alias("r"),
                                  F.lit(1).alias("in_s"), F.lit(0).alias("in_r"))
    fresh = recomputed.select(*ROLLUP_KEY, F.lit(None).cast("bigint").alias("s"), F.col("event_count").alias("r"),
                              F.lit(0).alias("in_s"), F.lit(1).alias("in_r"))
    both = stored.unionByName(fresh).groupBy(*ROLLUP_KEY).agg(
        F.max("s").alias("stored_event_count"),
        F.max("r").alias("recomputed_event_count"),
        F.max("in_s").alias("in_s"),
        F.max("in_r").alias("in_r"),
    )
    return both.where(
        ~F.col("stored_event_count").eqNullSafe(F.col("recomputed_event_count"))
        | (F.col("in_s") != F.col("in_r"))
    ).select(*ROLLUP_KEY, "stored_event_count", "recomputed_event_count")
