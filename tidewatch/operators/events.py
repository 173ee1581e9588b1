"""Decoding bus messages and reading typed fields out of the event JSON.

A message body is strict base64 of UTF-8 JSON. The event is parsed once into
a VARIANT; every field the rules need is then read in three narrow
projections: the member as a variant, its JSON kind, then typed values
(string, text, number, whole number). Each layer references only plain
columns of the one before, so Spark evaluates every variant lookup once per
row and the generated code stays small enough for whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.jsonvalue import is_integer_kind, is_number_kind

# Strict base64: standard alphabet, '=' only as final padding, whole quads.
_BASE64_CHARS = r"^[A-Za-z0-9+/]*+={0,2}\z"
_JSON_OBJECT_START = r"^[ \t\n\r]*\{"
_JSON_OBJECT_END = r"\}[ \t\n\r]*\z"
# What a body must hold to close the array it is parsed in and go on after it.
_CLOSES_ARRAY = r"\}[ \t\n\r]*\]"

# Event members read by ingestion and detection: column suffix -> JSON path.
TOP_FIELDS = {
    "event_type": "$.event_type",
    "timestamp": "$.timestamp",
    "region": "$.region",
    "device_id": "$.device_id",
    "service": "$.service",
    "transaction_id": "$.transaction_id",
    "payload": "$.payload",
}
PAYLOAD_FIELDS = (
    "temperature_c",
    "humidity_pct",
    "pressure_hpa",
    "battery_pct",
    "level",
    "message",
    "request_id",
    "user_id",
    "latency_ms",
    "amount_usd",
    "currency",
    "merchant",
    "payment_method",
    "status",
    "region",
)
FIELDS = {**TOP_FIELDS, **{f"p_{name}": f"$.payload.{name}" for name in PAYLOAD_FIELDS}}
NUMBER_FIELDS = ("p_temperature_c", "p_humidity_pct", "p_pressure_hpa", "p_battery_pct",
                 "p_latency_ms", "p_amount_usd")
WHOLE_FIELDS = ("p_battery_pct", "p_latency_ms")
# Members only ever read as text: no kind is needed, so they skip the variant layers.
TEXT_FIELDS = ("region", "p_request_id", "p_currency", "p_payment_method", "p_status", "p_region")


def evaluated_once(frame: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed exactly once per row.

    Catalyst substitutes a projected expression into each consumer and pushes
    filters below projections, so a filter on a column derived from the parsed
    event would re-parse the JSON inside the predicate, once per reference.
    Expanding a one-element array of the row's struct is a plan boundary that
    neither rewrite crosses: the columns below are evaluated once, and later
    filters and projections read them as plain attributes.
    """
    row = F.struct(*[F.col(c) for c in frame.columns])
    return frame.select(F.inline(F.array(row)))


def decode_text(data: Column) -> Column:
    """Decoded UTF-8 text of strict base64 ``data``; NULL when not strict or not UTF-8."""
    strict = data.rlike(_BASE64_CHARS) & (F.length(data) > 0) & (F.length(data) % 4 == 0)
    return F.try_validate_utf8(F.when(strict, F.unbase64(data)).cast("string"))


def _in_array(text: Column) -> Column:
    """The first value of ``text`` as a VARIANT, unless other values follow it after commas."""
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(values, "$[1]", "variant").isNull(), F.try_variant_get(values, "$[0]", "variant"))


def _is_member(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def json_value(text: Column) -> Column:
    """The VARIANT of ``text`` when it is one JSON value with nothing after it, else NULL.

    The parser stops after the first value. Inside an array, anything but the
    closing bracket after the value is an error; a text that closes the array
    itself is no member of an object.
    """
    return F.when(_is_member(text), _in_array(text))


def json_object(text: Column) -> Column:
    """As :func:`json_value`, for objects only, which are rarely parsed twice."""
    is_object = text.rlike(_JSON_OBJECT_START) & text.rlike(_JSON_OBJECT_END)
    return F.when(is_object & (~text.rlike(_CLOSES_ARRAY) | _is_member(text)), _in_array(text))


def decode(bus: DataFrame) -> DataFrame:
    """Every envelope with its decoded event; ``event`` is NULL when undecodable.

    Adds ``source`` (``unknown`` when the attributes or their source are null),
    ``event_json`` (the decoded text, byte for byte) and ``event``, a VARIANT
    of a JSON object with no repeated member name and no NaN or Infinity.
    """
    # Columns beyond the envelope (such as a stream's ingestion clock) are carried along.
    extra = [c for c in bus.columns if c not in ("message_id", "publish_time", "data", "attributes")]
    texted = bus.select(
        "message_id",
        "publish_time",
        "data",
        F.coalesce(F.col("attributes.source"), F.lit("unknown")).alias("source"),
        *extra,
        decode_text(F.col("data")).alias("_text"),
    )
    parsed = texted.select(
        "message_id", "publish_time", "data", "source", *extra, "_text", json_object(F.col("_text")).alias("event"),
    )
    return evaluated_once(parsed.select(
        "message_id", "publish_time", "data", "source", *extra,
        F.when(F.col("event").isNotNull(), F.col("_text")).alias("event_json"),
        "event",
    ))


def with_fields(decoded: DataFrame) -> DataFrame:
    """Add typed event fields to decoded messages.

    For every member ``x`` of :data:`FIELDS`: ``t_x`` the value as text
    (strings unchanged, other values as JSON text); except for
    :data:`TEXT_FIELDS`, also ``k_x`` its JSON kind (NULL when absent, ``VOID``
    for null) and ``s_x`` the value when it is a JSON string;
    for numeric members ``n_x`` (double when a JSON number) and ``i_x`` (true
    for a JSON integer); and for :data:`WHOLE_FIELDS` ``w_x``, the value as sent
    when it is a whole number that a bigint holds.
    ``payload_is_object`` tells whether the payload is a JSON object.
    """
    base = decoded.columns
    typed_fields = [name for name in FIELDS if name not in TEXT_FIELDS]
    texts = [F.try_variant_get(F.col("event"), FIELDS[name], "string").alias(f"t_{name}")
             for name in TEXT_FIELDS]
    members = decoded.select(
        *base,
        *texts,
        *[F.try_variant_get(F.col("event"), FIELDS[name], "variant").alias(f"m_{name}")
          for name in typed_fields],
    )
    base = base + [f"t_{name}" for name in TEXT_FIELDS]
    kinds = members.select(
        *base,
        *[F.col(f"m_{name}") for name in typed_fields],
        *[F.schema_of_variant(F.col(f"m_{name}")).alias(f"k_{name}") for name in typed_fields],
    )
    typed_cols: list[Column] = []
    for name in typed_fields:
        m, k = F.col(f"m_{name}"), F.col(f"k_{name}")
        typed_cols.append(k.alias(f"k_{name}"))
        if name == "payload":
            typed_cols.append(F.coalesce(k.startswith("OBJECT"), F.lit(False)).alias("payload_is_object"))
            continue
        typed_cols.append(F.when(k == F.lit("STRING"), F.try_variant_get(m, "$", "string")).alias(f"s_{name}"))
        typed_cols.append(F.try_variant_get(m, "$", "string").alias(f"t_{name}"))
        if name in NUMBER_FIELDS:
            typed_cols.append(F.when(is_number_kind(k), F.try_variant_get(m, "$", "double")).alias(f"n_{name}"))
            typed_cols.append(F.coalesce(is_integer_kind(k), F.lit(False)).alias(f"i_{name}"))
        if name in WHOLE_FIELDS:
            # Not through a double, which rounds from 2^53 on.
            number = F.when(is_number_kind(k), F.try_variant_get(m, "$", "decimal(38,9)"))
            typed_cols.append(F.when(number == F.floor(number), number.try_cast("bigint")).alias(f"w_{name}"))
    return evaluated_once(kinds.select(*base, *typed_cols))
