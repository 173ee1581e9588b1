"""Merging days, restoring lost events, creating absent tables and statistical detection."""

from datetime import date, datetime, timedelta, timezone

import pytest
from helpers import as_multiset
from pyspark.sql import functions as F

from tidewatch.operators.insights import incident_alerts, incidents
from tidewatch.operators.statistics import statistical_anomalies
from tidewatch.plans import jobs, warehouse
from tidewatch.schemas import LAYOUTS
from tidewatch.sources.archive import read_table
from tidewatch.sources.tables import Warehouse


def test_merging_keeps_every_row_and_happens_once(spark, small_tables):
    store = Warehouse.fresh(spark, "test_merge")
    store.create()
    events = read_table(spark, small_tables, "anomalies").where("timestamp >= '2026-03-12'")
    for part in (0, 1):
        store.append("anomalies", events.where(F.pmod(F.hash("entity_id"), F.lit(2)) == part))
    days = store.merge_days("anomalies", date(2026, 3, 15))
    assert days and max(days) < date(2026, 3, 15)
    assert as_multiset(store.table("anomalies").collect()) == as_multiset(events.collect())
    assert store.merge_days("anomalies", date(2026, 3, 15)) == []
    sizes = {r.day: r for r in store.day_sizes("anomalies").collect()}
    assert all(sizes[d].files == 1 for d in days) and sum(r.rows for r in sizes.values()) == events.count()


def test_lost_events_come_back_once(spark, small_tables):
    store = Warehouse.fresh(spark, "test_restore")
    store.create()
    audit = jobs.audit_events(spark, small_tables).checkpoint()
    whole = jobs.flatten_events(spark, small_tables).drop("ingested_at").distinct().checkpoint()
    lost = F.pmod(F.hash("event_time"), F.lit(3)) == 0
    store.append("processed_events", whole.where(~lost).withColumn("ingested_at", F.current_timestamp()))
    back = warehouse.restore(store, audit, f"{store.location}/aside").select(whole.columns)
    assert as_multiset(back.collect()) == as_multiset(whole.where(lost).collect())
    assert warehouse.restore(store, audit, f"{store.location}/aside_again").count() == 0


@pytest.mark.parametrize("present", [[], ["anomalies"]])
def test_only_absent_tables_are_created(spark, small_tables, tmp_path, present):
    for name in present:
        read_table(spark, small_tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert warehouse.setup_tables(spark, str(tmp_path)).count() == 8 + 22 + 9 + 15


def test_missing_required_value_fails_the_write(spark, small_tables):
    store = Warehouse.fresh(spark, "test_required")
    store.create()
    broken = read_table(spark, small_tables, "anomalies").limit(3).withColumn("severity", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="anomalies.severity is required"):
        store.append("anomalies", broken)


def test_changes_of_constant_series_and_new_devices_are_flagged(spark):
    now = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)
    readings = [("steady", 20.1, 48 + i) for i in range(30)] + [("varied", 18.0 + i % 5, 48 + i) for i in range(30)]
    readings += [("steady", 90.0, 1), ("steady", 20.1, 2), ("varied", 21.0, 1), ("new", 95.0, 1), ("new", 20.0, 2)]
    rows = [{"event_type": "iot_reading", "event_time": now - timedelta(hours=h), "device_id": d, "temperature_c": t} for d, t, h in readings]
    found = statistical_anomalies(spark.createDataFrame(rows, LAYOUTS["processed_events"].read_schema), now).collect()
    assert {(r.entity_id, r.raw_value, r.common_baseline) for r in found} == {("steady", 90.0, False), ("new", 95.0, True)}


def test_each_grave_incident_gives_one_alert(spark, small_tables):
    found = incidents(read_table(spark, small_tables, "anomalies"))
    grave = found.where(F.col("peak_severity").isin("HIGH", "CRITICAL")).count()
    assert incident_alerts(found).count() == grave > 0
