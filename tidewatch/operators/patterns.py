"""Patterns over many events: sequences, slow changes, like messages and values that last."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, hour_start, to_datetime, utc_date

# --------------------------------------------------------------- error logs


def message_template(message: Column) -> Column:
    """The words of a message, each that holds a digit replaced by ``<*>``."""
    words = F.filter(F.split(message, "[ \\t\\n\\r]+"), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit("<*>")).otherwise(w)), " ")


def error_templates(processed: DataFrame) -> DataFrame:
    """ERROR logs by service and message template: how many, the first and the last. A NULL message is an empty one."""
    errors = processed.where((F.col("event_type") == "app_log") & (F.col("log_level") == "ERROR"))
    return errors.groupBy("service", message_template(F.coalesce("message", F.lit(""))).alias("template")).agg(
        F.count(F.lit(1)).alias("errors"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


# ----------------------------------------------------------------- payments


def card_testing(processed: DataFrame, large: float = 2000.0, small: float = 50.0, least: int = 3, hours: int = 24) -> DataFrame:
    """Payments above ``large`` after at least ``least`` different ones of up to ``small`` by the same user.

    The small ones lie in the ``hours`` before it; others in between don't
    matter. Replayed rows count once. Both sides meet by user and day, so that
    a user's whole history is never compared with itself.
    """
    payments = processed.where(
        (F.col("event_type") == "transaction") & (F.col("user_id") != "") & (F.col("transaction_id") != "") & F.col("amount_usd").isNotNull()
    ).select("user_id", "transaction_id", "amount_usd", F.col("event_time").alias("paid_at"))
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    days = F.sequence(utc_date(F.col("paid_at") - span), utc_date(F.col("paid_at")))
    big = payments.where(F.col("amount_usd") > large).distinct().withColumn("day", F.explode(days))
    tries = payments.where(F.col("amount_usd") <= small).select(
        "user_id", utc_date(F.col("paid_at")).alias("day"), F.col("transaction_id").alias("tried"), F.col("paid_at").alias("tried_at")
    ).distinct()
    within = (F.col("tried_at") >= F.col("paid_at") - span) & (F.col("tried_at") < F.col("paid_at"))
    return (
        big.join(tries, ["user_id", "day"]).where(within)
        .groupBy("user_id", "transaction_id", "paid_at", "amount_usd")
        .agg(F.count_distinct("tried").alias("small_payments"), F.min("tried_at").alias("first_small_at"))
        .where(F.col("small_payments") >= least)
    )


# ------------------------------------------------------------------ sensors

LEARNED_HOURS = 25
SLACK, LONGEST_STEP, LIMIT = 2.5, 5.0, 25.0
DRIFT_STATE = "struct<first:array<double>,baseline:double,up:double,down:double>"
_DRIFTS = "array<struct<detected_at:timestamp,direction:string,baseline:double,score:double>>"


def hourly_temperatures(processed: DataFrame) -> DataFrame:
    """The mean temperature of each device in each UTC hour that has readings."""
    readings = processed.where((F.col("event_type") == "iot_reading") & F.col("device_id").isNotNull() & F.col("temperature_c").isNotNull())
    return readings.groupBy("device_id", hour_start(F.col("event_time")).alias("hour")).agg(F.avg("temperature_c").alias("x"))


def follow_drift(hours: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Carry each device's cumulative sums on over ``hours``: device_id, the new ``state`` and the ``drifts`` found.

    The baseline is the median of a device's first 25 hours. From then on, what
    an hour lies above or below it by more than 2.5 degrees adds up, at most 5
    an hour, so that no single hour tells. A sum above 25 is a drift, and both
    start anew. ``states`` are those returned for earlier hours, all of which
    must lie before ``hours``; a device without new hours keeps its state.
    """
    series = hours.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("hour", "x"))).alias("series"))
    if states is None:
        known = series.withColumn("state", F.lit(None).cast(DRIFT_STATE))
    else:
        known = series.join(states.select("device_id", "state"), "device_id", "full")
    nothing = F.struct(F.array().cast("array<double>").alias("first"), F.lit(None).cast("double").alias("baseline"), F.lit(0.0).alias("up"), F.lit(0.0).alias("down"))
    start = F.struct(F.coalesce("state", nothing).alias("s"), F.array().cast(_DRIFTS).alias("drifts"))

    def step(now: Column, hour: Column) -> Column:
        s, x = now["s"], hour["x"]
        learned = F.size(s["first"]) >= LEARNED_HOURS
        first = F.when(learned, s["first"]).otherwise(F.array_append(s["first"], x))
        baseline = F.when(learned, s["baseline"]).when(F.size(first) == LEARNED_HOURS, F.get(F.array_sort(first), LEARNED_HOURS // 2))
        added = lambda total, away: F.when(learned, F.greatest(F.lit(0.0), total + F.least(F.lit(LONGEST_STEP), away - SLACK))).otherwise(F.lit(0.0))
        # Bound to a variable each, so that the sums are computed once an hour.
        return F.transform(F.array(F.struct(added(s["up"], x - s["baseline"]).alias("up"), added(s["down"], s["baseline"] - x).alias("down"))), lambda sums: F.struct(
            F.struct(
                first.alias("first"), baseline.alias("baseline"),
                *[F.when(F.greatest(sums["up"], sums["down"]) > LIMIT, F.lit(0.0)).otherwise(sums[c]).alias(c) for c in ("up", "down")],
            ).alias("s"),
            F.when(F.greatest(sums["up"], sums["down"]) > LIMIT, F.array_append(now["drifts"], F.struct(
                hour["hour"].alias("detected_at"), F.when(sums["up"] > LIMIT, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
                baseline.alias("baseline"), F.greatest(sums["up"], sums["down"]).alias("score"),
            ))).otherwise(now["drifts"]).alias("drifts"),
        ))[0]

    series = F.coalesce("series", F.array().cast("array<struct<hour:timestamp,x:double>>"))
    return known.select("device_id", F.aggregate(series, start, step).alias("now")).select("device_id", F.col("now.s").alias("state"), "now.drifts")


def filled_trend(processed: DataFrame, as_of: datetime | str, lookback_minutes: int = 120, max_age_minutes: int = 15) -> DataFrame:
    """Per minute, the mean temperature over all devices, each with its last known value.

    A value counts from its reading until the next one, at most ``max_age_minutes``.
    ``filled`` counts the devices whose reading is a minute old or more. Each
    device is cut down to one reading a minute before its readings are put in
    order, so that one that reports very often is no burden.
    """
    end = to_datetime(as_of)
    start = end - timedelta(minutes=lookback_minutes)
    minute, one = 60_000_000, F.expr("INTERVAL 1 MINUTE")
    recent = processed.where(
        (F.col("event_type") == "iot_reading") & F.col("device_id").isNotNull() & F.col("temperature_c").isNotNull()
        & (F.col("event_time") >= as_timestamp(start - timedelta(minutes=max_age_minutes))) & (F.col("event_time") <= as_timestamp(end))
    )
    # The first of the series' minutes at or after the reading.
    offset = int(end.timestamp() * 1_000_000) % minute
    seen_at = F.timestamp_micros(F.ceil((F.unix_micros("event_time") - offset) / minute) * minute + offset)
    last = recent.groupBy("device_id", seen_at.alias("seen_at")).agg(
        F.max(F.struct("event_time", "ingested_at", "temperature_c")).alias("reading")
    )
    following = F.lead("seen_at").over(Window.partitionBy("device_id").orderBy("seen_at"))
    expires = F.col("reading.event_time") + F.expr(f"INTERVAL {int(max_age_minutes)} MINUTES")
    until = F.least(F.coalesce(following - one, as_timestamp(end)), expires, as_timestamp(end))
    lasting = last.withColumn("until", until).where(F.col("until") >= F.col("seen_at"))
    values = lasting.select(F.explode(F.sequence("seen_at", "until", one)).alias("minute"), "reading")
    per_minute = values.groupBy("minute").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("minute") - one >= F.col("reading.event_time")).alias("filled"),
        F.avg("reading.temperature_c").alias("avg_temperature_c"),
    )
    grid = processed.sparkSession.range(lookback_minutes + 1).select(
        F.timestamp_micros(F.col("id") * minute + int(start.timestamp() * 1_000_000)).alias("minute")
    )
    return grid.join(per_minute, "minute", "left").select(
        "minute", F.coalesce("devices", F.lit(0)).alias("devices"), F.coalesce("filled", F.lit(0)).alias("filled"), "avg_temperature_c"
    )
