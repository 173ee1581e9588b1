"""Rule-based anomaly detection, severity grading and alerts.

Detection reads every decoded message of a known type, valid or not, and
builds all of an event's rule hits as an array of structs that ``inline``
expands: one scan, one projection, no shuffle, at most three rows per event.
Rules are data (:class:`AnomalyRules`), so thresholds can change without code
changes, and :func:`redetect` reapplies them to stored processed events.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp
from tidewatch.functions.text import float_text, json_number_text, money_text
from tidewatch.functions.timeparse import parse_iso_timestamp
from tidewatch.operators.events import evaluated_once
from tidewatch.schemas import ANOMALY_COLUMNS


@dataclass(frozen=True)
class Band:
    """Inclusive normal band of one sensor measure."""

    field: str
    low: float
    high: float

    @property
    def label(self) -> str:
        return f"[{_bound_text(self.low)},{_bound_text(self.high)}]"


def _bound_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds of the anomaly rules; the defaults are the production values."""

    # Normal bands of the sensor measures, inclusive (field, low, high).
    bands: tuple[Band, ...] = field(
        default_factory=lambda: (
            Band("temperature_c", -10, 50),
            Band("humidity_pct", 10, 95),
            Band("pressure_hpa", 980, 1050),
        )
    )
    # Log levels that raise an error_log anomaly.
    error_levels: tuple[str, ...] = ("ERROR",)
    # Amount above which a payment is high value, and above which that is CRITICAL.
    amount_threshold: float = 2000.0
    critical_amount: float = 10000.0
    # Merchants whose payments are flagged.
    flagged_merchants: tuple[str, ...] = ("Unknown",)
    # Characters of a log message quoted in the description.
    quoted_chars: int = 120


DEFAULT_RULES = AnomalyRules()

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_SEVERITIES = ("HIGH", "CRITICAL")

_ANOMALY_STRUCT = (
    "struct<entity_id:string,timestamp:timestamp,anomaly_type:string,severity:string,"
    "description:string,raw_value:double,threshold:double,region:string>"
)


def grade_severity(x: Column, low: float, high: float) -> Column:
    """Severity of ``x`` against the band [low, high].

    ``ratio = (|x - mid| - half) / half`` with mid and half the band's centre
    and half-width: above 1.5 CRITICAL, above 0.75 HIGH, above 0.25 MEDIUM,
    else LOW. A zero-width band grades LOW.
    """
    mid = (low + high) / 2
    half = (high - low) / 2
    if half == 0:
        return F.lit("LOW")
    ratio = (F.abs(x - F.lit(mid)) - F.lit(half)) / F.lit(half)
    return (
        F.when(ratio > 1.5, F.lit("CRITICAL"))
        .when(ratio > 0.75, F.lit("HIGH"))
        .when(ratio > 0.25, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def _hit(entity: Column, ts: Column, kind: Column, severity: Column, description: Column,
         raw_value: Column, threshold: Column, region: Column) -> Column:
    return F.struct(
        entity.alias("entity_id"),
        ts.alias("timestamp"),
        kind.alias("anomaly_type"),
        severity.alias("severity"),
        description.cast("string").alias("description"),
        raw_value.cast("double").alias("raw_value"),
        threshold.cast("double").alias("threshold"),
        region.alias("region"),
    )


def _band_hit(band: Band, value: Column, value_text: Column, entity: Column, ts: Column,
              region: Column) -> Column:
    outside = (value < F.lit(float(band.low))) | (value > F.lit(float(band.high)))
    crossed = F.when(value > F.lit(float(band.high)), F.lit(float(band.high))).otherwise(
        F.lit(float(band.low))
    )
    description = F.concat(
        F.lit(f"{band.field}="), value_text, F.lit(f" outside {band.label} on "), entity
    )
    hit = _hit(entity, ts, F.lit(f"threshold:{band.field}"), grade_severity(value, band.low, band.high),
               description, value, crossed, region)
    return F.when(value.isNotNull() & outside, hit)


def _error_log_hit(level: Column, message: Column, entity: Column, ts: Column, region: Column,
                   rules: AnomalyRules) -> Column:
    description = F.concat(
        F.lit("ERROR in "), entity, F.lit(": "),
        F.substring(F.coalesce(message, F.lit("")), 1, rules.quoted_chars),
    )
    hit = _hit(entity, ts, F.lit("error_log"), F.lit("HIGH"), description, F.lit(None),
               F.lit(None), region)
    return F.when(F.coalesce(level.isin(*rules.error_levels), F.lit(False)), hit)


def _payment_hits(amount: Column, merchant: Column, entity: Column, ts: Column, region: Column,
                  rules: AnomalyRules) -> list[Column]:
    high = F.when(
        amount > F.lit(rules.amount_threshold),
        _hit(
            entity, ts, F.lit("high_value_transaction"),
            F.when(amount > F.lit(rules.critical_amount), F.lit("CRITICAL")).otherwise(F.lit("HIGH")),
            F.concat(F.lit("Transaction $"), money_text(amount),
                     F.lit(f" exceeds threshold ${rules.amount_threshold!r}")),
            amount, F.lit(rules.amount_threshold), region,
        ),
    )
    flagged = F.when(
        F.coalesce(merchant.isin(*rules.flagged_merchants), F.lit(False)),
        _hit(
            entity, ts, F.lit("suspicious_merchant"), F.lit("MEDIUM"),
            F.concat(F.lit("Transaction with flagged merchant: "), merchant),
            amount, F.lit(None), region,
        ),
    )
    return [high, flagged]


def _expand(frame: DataFrame, hits: Column) -> DataFrame:
    """One row per non-NULL struct of ``hits`` with the anomaly columns."""
    return (
        frame.select("event_type", F.array_compact(hits).alias("_hits"))
        .select("event_type", F.inline("_hits"))
        .select(*ANOMALY_COLUMNS)
    )


def detect(fields: DataFrame, as_of: datetime | str | Column,
           rules: AnomalyRules = DEFAULT_RULES,
           event_types: tuple[str, ...] = ("iot_reading", "app_log", "transaction")) -> DataFrame:
    """Anomaly rows of decoded messages carrying the typed fields of
    :func:`~tidewatch.operators.events.with_fields`.

    Validity plays no part. A missing or null timestamp is stamped with
    ``as_of``; any other unparseable timestamp drops the event. A payload that
    is not an object counts as empty.
    """
    clock = as_timestamp(as_of)
    missing_ts = F.col("k_timestamp").isNull() | (F.col("k_timestamp") == F.lit("VOID"))
    ts = F.when(missing_ts, clock).otherwise(parse_iso_timestamp(F.col("s_timestamp")))
    amount_missing = F.col("k_p_amount_usd").isNull() | (F.col("k_p_amount_usd") == F.lit("VOID"))
    staged = fields.where(F.col("event").isNotNull() & F.col("s_event_type").isin(*event_types)).select(
        F.col("s_event_type").alias("event_type"),
        ts.alias("ts"),
        F.coalesce(F.col("t_region"), F.lit("")).alias("region"),
        F.coalesce(F.col("t_device_id"), F.lit("unknown")).alias("device"),
        F.coalesce(F.col("t_service"), F.lit("unknown")).alias("service"),
        F.coalesce(F.col("t_transaction_id"), F.lit("unknown")).alias("txn"),
        F.col("s_p_level").alias("level"),
        F.col("t_p_message").alias("message"),
        F.when(amount_missing, F.lit(0.0)).otherwise(F.col("n_p_amount_usd")).alias("amount"),
        F.col("s_p_merchant").alias("merchant"),
        *[F.col(f"n_p_{b.field}").alias(f"v_{b.field}") for b in rules.bands],
        *[json_number_text(F.col(f"n_p_{b.field}"), F.col(f"i_p_{b.field}"),
                           F.get_json_object("event_json", f"$.payload.{b.field}")).alias(f"vt_{b.field}")
          for b in rules.bands],
    )
    staged = evaluated_once(staged).where(F.col("ts").isNotNull())

    et = F.col("event_type")
    ts_c, region_c = F.col("ts"), F.col("region")
    hits: list[Column] = []
    for band in rules.bands:
        hits.append(F.when(et == "iot_reading",
                           _band_hit(band, F.col(f"v_{band.field}"), F.col(f"vt_{band.field}"),
                                     F.col("device"), ts_c, region_c)))
    hits.append(F.when(et == "app_log",
                       _error_log_hit(F.col("level"), F.col("message"), F.col("service"), ts_c,
                                      region_c, rules)))
    for hit in _payment_hits(F.col("amount"), F.col("merchant"), F.col("txn"), ts_c, region_c, rules):
        hits.append(F.when(et == "transaction", hit))
    return _expand(staged, F.array(*[h.cast(_ANOMALY_STRUCT) for h in hits]))


def redetect(processed: DataFrame, rules: AnomalyRules = DEFAULT_RULES) -> DataFrame:
    """The anomaly rules applied to stored ``processed_events`` rows.

    Timestamps are the event times; measures print as the shortest decimal of
    the stored double; a NULL amount counts as 0.
    """
    staged = processed.select(
        "event_type",
        F.col("event_time").alias("ts"),
        F.coalesce(F.col("region"), F.lit("")).alias("region"),
        F.coalesce(F.col("device_id"), F.lit("unknown")).alias("device"),
        F.coalesce(F.col("service"), F.lit("unknown")).alias("service"),
        F.coalesce(F.col("transaction_id"), F.lit("unknown")).alias("txn"),
        F.col("log_level").alias("level"),
        "message",
        F.coalesce(F.col("amount_usd"), F.lit(0.0)).alias("amount"),
        "merchant",
        *[F.col(b.field).cast("double").alias(f"v_{b.field}") for b in rules.bands],
        *[float_text(F.col(b.field).cast("double")).alias(f"vt_{b.field}") for b in rules.bands],
    )
    staged = evaluated_once(staged)
    et = F.col("event_type")
    ts = F.col("ts")
    hits: list[Column] = []
    for band in rules.bands:
        hits.append(F.when(et == "iot_reading",
                           _band_hit(band, F.col(f"v_{band.field}"), F.col(f"vt_{band.field}"),
                                     F.col("device"), ts, F.col("region"))))
    hits.append(F.when(et == "app_log",
                       _error_log_hit(F.col("level"), F.col("message"), F.col("service"), ts, F.lit(""),
                                      rules)))
    for hit in _payment_hits(F.col("amount"), F.col("merchant"), F.col("txn"), ts, F.lit(""), rules):
        hits.append(F.when(et == "transaction", hit))
    return _expand(staged, F.array(*[h.cast(_ANOMALY_STRUCT) for h in hits]))


RULE_VERSION = ("version int, valid_from timestamp, bands array<struct<field:string,low:double,high:double>>, "
                "amount_threshold double, critical_amount double")


def redetect_versions(processed: DataFrame, versions: DataFrame) -> DataFrame:
    """:func:`redetect`, with each event judged by the limits that were valid at its ``event_time``; adds ``rule_version``.

    ``versions`` has the columns of :data:`RULE_VERSION`. A version holds from
    its ``valid_from`` (NULL: from the beginning) until the next one starts; two
    can't start together. Each reads only the events of its own time, so the
    history is read once in all.
    """
    rows = sorted(versions.collect(), key=lambda r: (r.valid_from is not None, r.valid_from))  # one row for each change of the limits
    if any(a.valid_from == b.valid_from for a, b in pairwise(rows)):
        raise ValueError("two rule versions start at the same time")
    found = []
    for row, following in zip(rows, [*rows[1:], None], strict=True):
        rules = AnomalyRules(bands=tuple(Band(*b) for b in row.bands), amount_threshold=row.amount_threshold, critical_amount=row.critical_amount)
        events = processed
        if row.valid_from:
            events = events.where(F.col("event_time") >= F.lit(row.valid_from))
        if following:
            events = events.where(F.col("event_time") < F.lit(following.valid_from))
        found.append(redetect(events, rules).withColumn("rule_version", F.lit(row.version)))
    if not found:
        raise ValueError("no rule version is given")
    return reduce(DataFrame.unionByName, found)


def tuned_limits(processed: DataFrame, rules: AnomalyRules = DEFAULT_RULES, beyond: int = 40) -> DataFrame:
    """Limits for each region and measure that leave at most one value in ``beyond`` outside on each side.

    Also tells how many values lie outside of the limits of ``rules``, and of
    the proposed ones. Payments have no lower limit. Equal values are counted
    before they are put in order, so that only different ones are sorted.
    """
    banded = {b.field: (b.low, b.high) for b in rules.bands}
    limits = {**banded, "amount_usd": (None, rules.amount_threshold)}
    kind = lambda name: "transaction" if name == "amount_usd" else "iot_reading"
    outside = lambda x, low, high: (x > high) | (F.lit(False) if low is None else x < low)
    measures = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.when(F.col("event_type") == kind(name), F.col(name)).alias("value"), outside(F.col(name), *band).alias("outside"))
        for name, band in limits.items()
    ]))
    values = processed.select("region", measures.alias("m")).where(F.col("m.value").isNotNull()).groupBy("region", "m.measure", "m.value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("m.outside").alias("outside")
    )
    group = Window.partitionBy("region", "measure")
    ranked = values.withColumns({"upto": F.sum("n").over(group.orderBy("value")), "all": F.sum("n").over(group)})
    k = F.floor(F.col("all") / beyond) + 1
    low, high = F.col("upto") >= k, F.col("upto") >= F.col("all") - k + 1
    has_low = F.col("measure") != "amount_usd"
    return ranked.groupBy("region", "measure").agg(
        F.sum("n").alias("value_count"),
        F.min(F.when(low & has_low, F.col("value"))).alias("proposed_low"),
        F.min(F.when(high, F.col("value"))).alias("proposed_high"),
        F.sum("outside").alias("current_anomalies"),
        (F.coalesce(F.max(F.when(~low & has_low, F.col("upto"))), F.lit(0)) + F.sum("n") - F.min(F.when(high, F.col("upto")))).alias("proposed_anomalies"),
    )


def select_alerts(anomalies: DataFrame, severities: tuple[str, ...] = ALERT_SEVERITIES) -> DataFrame:
    """Anomalies that page someone: HIGH and CRITICAL, repeats included."""
    return anomalies.where(F.col("severity").isin(*severities))


def alert_messages(anomalies: DataFrame, severities: tuple[str, ...] = ALERT_SEVERITIES) -> DataFrame:
    """Alert bodies and routing attributes for HIGH and CRITICAL anomalies.

    ``value`` is one JSON object with all nine anomaly members, nulls written
    as ``null`` and the timestamp as ISO-8601 UTC text.
    """
    body = F.to_json(
        F.struct(
            "event_type",
            "entity_id",
            F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
            "anomaly_type",
            "severity",
            "description",
            "raw_value",
            "threshold",
            "region",
        ),
        {"ignoreNullFields": "false"},
    )
    return select_alerts(anomalies, severities).select(
        body.alias("value"), "severity", "anomaly_type", "event_type"
    )
