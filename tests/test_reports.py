"""Reports and write jobs on hand-made rows with nulls, broken JSON and future dates."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.operators import reports
from tidewatch.plans import jobs, warehouse
from tidewatch.schemas import PROCESSED_EVENTS, RAW_EVENTS
from tidewatch.sources.archive import read_table
from tidewatch.sources.tables import Warehouse

NOW = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)


def audit(spark, rows):
    """Audit rows of (event_type, raw_json, minutes ago, is_valid, errors)."""
    made = [("", t, raw, NOW - timedelta(minutes=ago), valid, errors, "s", "1") for t, raw, ago, valid, errors in rows]
    return spark.createDataFrame(made, RAW_EVENTS.read_schema)


def test_lag_is_unknown_unless_the_stored_event_is_one_json_object(spark):
    at = lambda **back: json.dumps({"timestamp": (NOW - timedelta(**back)).isoformat()})
    rows = [
        ("app_log", at(minutes=10, seconds=1), 10, True, "[]"), ("app_log", at(minutes=9, seconds=58), 10, True, "[]"),
        ("app_log", at(hours=5) + " trailing", 10, True, "[]"), ("app_log", at(hours=5) + ", {}", 10, True, "[]"),
        ("app_log", '{"timestamp": 5}', 10, True, "[]"), ("app_log", at(hours=5), 10, False, "[]"), ("app_log", at(hours=5), 60, True, "[]"),
        ("iot_reading", '{"timestamp": "2026-03-15"}', 1, True, "[]"), ("transaction", at(minutes=-5), -3, True, "[]"),
    ]
    found = {r.event_type: (r.avg_lag_seconds, r.max_lag_seconds) for r in reports.ingestion_lag(audit(spark, rows), NOW).collect()}
    assert found == {"app_log": (-0.5, 1), "iot_reading": (None, None), "transaction": (-120.0, -120)}


def test_errors_count_once_a_row_and_only_from_whole_json(spark):
    errors = ['["a","b"]', '["a","a"]', "[]", None, '["a"] x', '["a"],["b"]', '["a"]],[["b"]', '{"a":1}', '["b",1]', "[null]"]
    rows = [("app_log", "{}", 1, False, e) for e in errors]
    found = {(r.event_type, r.error, r.rows) for r in reports.validation_error_summary(audit(spark, rows)).collect()}
    assert found == {("app_log", "a", 2), ("app_log", "b", 1)}


def test_service_rates_of_the_last_hour(spark):
    columns = ["event_type", "event_time", "ingested_at", "service", "log_level", "latency_ms"]
    log = lambda service, ago, level, ms: ("app_log", NOW - timedelta(minutes=ago), NOW, service, level, ms)
    rows = [log("a", 59, "ERROR", None), log("a", 5, "INFO", 10), log("a", -5, "INFO", 21), log("a", 60, "ERROR", 900),
            log("b", 1, "error", None), log(None, 1, "ERROR", 7), ("transaction", NOW, NOW, "a", "ERROR", 1)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c in columns[1:3] else 'bigint' if c == 'latency_ms' else 'string'}" for c in columns))
    frame = frame.withColumns({f.name: F.lit(None).cast(f.dataType) for f in PROCESSED_EVENTS.schema if f.name not in columns})
    found = [tuple(r) for r in reports.service_error_rates(frame, NOW).collect()]
    assert found == [(None, 1, 1, 100.0, 7.0, 7), ("a", 3, 1, 33.33, 15.5, 21), ("b", 1, 0, 0.0, None, None)]


def test_repair_stores_the_recounted_minutes(spark, small_tables):
    stored = warehouse.repaired_rollups(spark, small_tables).drop("computed_at")
    pure = jobs.refreshed_rollups(spark, small_tables, lookback_minutes=24 * 60).drop("computed_at")
    assert stored.exceptAll(pure).isEmpty() and pure.exceptAll(stored).isEmpty()


def test_rebuild_tells_how_many_rows_it_wrote(spark, small_tables):
    tables = Warehouse.fresh(spark, "rebuild")
    tables.create()
    processed = read_table(spark, small_tables, "processed_events")
    assert warehouse.rebuild_rollups(tables, processed) == tables.table("hourly_aggregates").count() > 0
    assert warehouse.rebuild_rollups(tables, processed.where("false")) == 0
