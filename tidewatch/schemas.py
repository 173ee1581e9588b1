"""Declared schemas and storage layout of the monitoring tables.

Nothing is inferred: the message envelope and the four stored tables have
fixed schemas, and every writer and reader projects onto them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

EVENT_TYPES = ("iot_reading", "app_log", "transaction")

ENVELOPE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("event_type", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
    ]
)

_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "struct<event_type:string,source:string>": ENVELOPE["attributes"].dataType,
}

# Columns of the stored tables in order: (name, type, nullable).
BUS_MESSAGES_FIELDS = (
    ("message_id", "string", True),
    ("publish_time", "string", True),
    ("data", "string", True),
    ("attributes", "struct<event_type:string,source:string>", True),
    ("published_at", "timestamp", False),
)
RAW_EVENTS_FIELDS = (
    ("event_id", "string", True),
    ("event_type", "string", False),
    ("raw_json", "string", False),
    ("ingested_at", "timestamp", False),
    ("is_valid", "boolean", True),
    ("errors", "string", True),
    ("source", "string", True),
    ("message_id", "string", True),
)
PROCESSED_EVENTS_FIELDS = (
    ("event_type", "string", False),
    ("event_time", "timestamp", False),
    ("ingested_at", "timestamp", False),
    ("pipeline_ver", "string", True),
    ("region", "string", True),
    ("device_id", "string", True),
    ("temperature_c", "double", True),
    ("humidity_pct", "double", True),
    ("pressure_hpa", "double", True),
    ("battery_pct", "bigint", True),
    ("service", "string", True),
    ("log_level", "string", True),
    ("message", "string", True),
    ("request_id", "string", True),
    ("user_id", "string", True),
    ("latency_ms", "bigint", True),
    ("transaction_id", "string", True),
    ("amount_usd", "double", True),
    ("currency", "string", True),
    ("merchant", "string", True),
    ("payment_method", "string", True),
    ("status", "string", True),
)
ANOMALIES_FIELDS = (
    ("event_type", "string", False),
    ("entity_id", "string", False),
    ("timestamp", "timestamp", False),
    ("anomaly_type", "string", False),
    ("severity", "string", False),
    ("description", "string", True),
    ("raw_value", "double", True),
    ("threshold", "double", True),
    ("region", "string", True),
)
HOURLY_AGGREGATES_FIELDS = (
    ("event_type", "string", False),
    ("window_start", "timestamp", False),
    ("region", "string", True),
    ("entity_id", "string", True),
    ("event_count", "bigint", True),
    ("avg_temperature_c", "double", True),
    ("min_temperature_c", "double", True),
    ("max_temperature_c", "double", True),
    ("avg_humidity_pct", "double", True),
    ("avg_pressure_hpa", "double", True),
    ("error_count", "bigint", True),
    ("avg_latency_ms", "double", True),
    ("total_amount_usd", "double", True),
    ("txn_count", "bigint", True),
    ("computed_at", "timestamp", False),
)


def struct_of(fields, nullable_only: bool = False) -> T.StructType:
    """The StructType of a field list; ``nullable_only`` relaxes NOT NULL for reading files."""
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True if nullable_only else nullable) for name, kind, nullable in fields]
    )


def ddl_of(fields) -> str:
    """The field list as a Spark DDL column list."""
    return ", ".join(
        f"`{name}` {kind}{'' if nullable else ' NOT NULL'}" for name, kind, nullable in fields
    )


@dataclass(frozen=True)
class TableLayout:
    """How a monitoring table is stored.

    ``day_source`` is the timestamp whose UTC date partitions the table (held in
    the extra partition column ``day``); ``cluster_by`` are the columns files
    are sorted by within a partition, so that Parquet min/max statistics let
    scans skip row groups; ``retention_days`` is how long a day is kept.
    """

    name: str
    fields: tuple
    day_source: str
    cluster_by: tuple[str, ...]
    retention_days: int = 90

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.fields)

    @property
    def read_schema(self) -> T.StructType:
        return struct_of(self.fields, nullable_only=True)

    @property
    def ddl(self) -> str:
        return ddl_of(self.fields)

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.fields]


RAW_EVENTS = TableLayout("raw_events", RAW_EVENTS_FIELDS, "ingested_at", ())
PROCESSED_EVENTS = TableLayout(
    "processed_events", PROCESSED_EVENTS_FIELDS, "event_time", ("event_type", "region")
)
ANOMALIES = TableLayout("anomalies", ANOMALIES_FIELDS, "timestamp", ("severity", "event_type"))
HOURLY_AGGREGATES = TableLayout(
    "hourly_aggregates", HOURLY_AGGREGATES_FIELDS, "window_start", ("event_type",)
)

# The four tables that monitoring fills, and the archive of messages they can be filled from again.
TABLES = (RAW_EVENTS, PROCESSED_EVENTS, ANOMALIES, HOURLY_AGGREGATES)
BUS_MESSAGES = TableLayout("bus_messages", BUS_MESSAGES_FIELDS, "published_at", ())
LAYOUTS = {t.name: t for t in (*TABLES, BUS_MESSAGES)}

RAW_EVENTS_COLUMNS = RAW_EVENTS.columns
PROCESSED_EVENTS_COLUMNS = PROCESSED_EVENTS.columns
ANOMALY_COLUMNS = ANOMALIES.columns
ROLLUP_COLUMNS = HOURLY_AGGREGATES.columns
ROLLUP_KEY = ("event_type", "window_start", "region", "entity_id")
ROLLUP_MEASURES = (
    "event_count",
    "avg_temperature_c",
    "min_temperature_c",
    "max_temperature_c",
    "avg_humidity_pct",
    "avg_pressure_hpa",
    "error_count",
    "avg_latency_ms",
    "total_amount_usd",
    "txn_count",
)
