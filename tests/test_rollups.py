"""Minute rollups, version history, refreshes and drift."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset
from tidewatch.operators import rollups
from tidewatch.plans import jobs
from tidewatch.sources.archive import read_table

AS_OF = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)


def _processed_rows(spark, rows):
    from tidewatch.schemas import PROCESSED_EVENTS
    full = []
    for row in rows:
        values = {name: None for name in PROCESSED_EVENTS.columns}
        values.update(row)
        full.append(tuple(values[c] for c in PROCESSED_EVENTS.columns))
    return spark.createDataFrame(full, PROCESSED_EVENTS.read_schema)


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_minute_windows_and_null_groups(spark):
    base = {"event_type": "iot_reading", "ingested_at": ts("2024-01-31T00:32:00"), "region": "r",
            "device_id": "d", "humidity_pct": 50.0}
    rows = [
        dict(base, event_time=ts("2024-01-31T00:30:59.999999"), temperature_c=1.005),
        dict(base, event_time=ts("2024-01-31T00:31:00"), temperature_c=2.0),
        dict(base, event_time=ts("2024-01-31T00:31:30"), temperature_c=None),
        dict(base, event_time=ts("2024-01-31T00:31:30"), region=None, temperature_c=3.0),
    ]
    out = {(r.window_start.minute, r.region): r for r in rollups.rollup(_processed_rows(spark, rows)).collect()}
    assert set(out) == {(30, "r"), (31, "r"), (31, None)}
    assert out[(30, "r")].avg_temperature_c == 1.01  # exact half rounds away from zero
    assert out[(31, "r")].event_count == 2 and out[(31, "r")].avg_temperature_c == 2.0
    assert out[(31, "r")].error_count is None and out[(31, "r")].txn_count is None


def test_log_minute_of_only_errors_has_null_latency(spark):
    rows = [{"event_type": "app_log", "event_time": ts("2024-01-31T00:30:10"), "ingested_at": ts("2024-01-31T00:30:11"),
             "region": "", "service": "auth", "log_level": "ERROR", "latency_ms": None}] * 3
    (row,) = rollups.rollup(_processed_rows(spark, rows)).collect()
    assert (row.event_count, row.error_count, row.avg_latency_ms) == (3, 3, None)
    assert row.avg_temperature_c is None and row.total_amount_usd is None


def test_rollup_counts_are_conserved(spark, medium_tables):
    processed = read_table(spark, medium_tables, "processed_events")
    want = {r.event_type: r["count"] for r in processed.groupBy("event_type").count().collect()
            if r.event_type in ("iot_reading", "app_log", "transaction")}
    got = {r.event_type: r.n for r in rollups.rollup(processed).groupBy("event_type")
           .agg(F.sum("event_count").alias("n")).collect()}
    assert got == want


def test_latest_is_idempotent(spark, medium_tables):
    latest = jobs.latest_rollups(spark, medium_tables)
    again = rollups.latest_rollups(latest)
    assert as_multiset(latest.collect()) == as_multiset(again.collect())


def test_refresh_rerun_changes_nothing(spark, small_tables):
    stored = read_table(spark, small_tables, "hourly_aggregates")
    processed = read_table(spark, small_tables, "processed_events")
    once = rollups.refresh(stored, processed, AS_OF)
    twice = rollups.refresh(once, processed, AS_OF)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_refresh_with_nothing_new_returns_the_stored_table(spark, small_tables):
    stored = read_table(spark, small_tables, "hourly_aggregates")
    processed = read_table(spark, small_tables, "processed_events").where(F.lit(False))
    out = rollups.refresh(stored, processed, AS_OF)
    assert out.count() == stored.count()


def test_replay_equals_ticks_run_one_by_one(spark, small_tables):
    stored = read_table(spark, small_tables, "hourly_aggregates")
    processed = read_table(spark, small_tables, "processed_events")
    first, last = AS_OF - timedelta(minutes=12), AS_OF
    table = stored
    tick = first
    while tick <= last:
        table = rollups.refresh(table, processed, tick).checkpoint()
        tick += timedelta(minutes=1)
    closed_form = rollups.replay_refreshes(stored, processed, first, last)
    assert as_multiset(table.collect()) == as_multiset(closed_form.collect())


def test_drift_finds_changed_and_one_sided_keys(spark, small_tables):
    latest = jobs.latest_rollups(spark, small_tables)
    fresh = jobs.recomputed_rollups(spark, small_tables)
    assert rollups.drift(fresh, fresh).count() == 0
    changed = fresh.withColumn("event_count", F.col("event_count") + 1)
    assert rollups.drift(fresh, changed).count() == fresh.count()
    assert rollups.drift(latest.limit(0), fresh).count() == fresh.count()
