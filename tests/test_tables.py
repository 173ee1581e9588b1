"""Catalog tables, replay-safe writes, expiry and the streaming queries."""

from datetime import date

from helpers import as_multiset
from pyspark.sql import functions as F

from tidewatch.operators import reports, rollups
from tidewatch.plans import jobs, warehouse
from tidewatch.plans.jobs import ARCHIVE_AS_OF
from tidewatch.sources.archive import read_bus_messages, read_table
from tidewatch.sources.tables import Warehouse
from tidewatch.streaming import jobs as streams


def test_setup_is_idempotent_and_describes_the_tables(spark, small_tables):
    rows = warehouse.setup_tables(spark, small_tables).collect()
    assert len(rows) == 8 + 22 + 9 + 15
    by_key = {(r.table_name, r.column_name): r for r in rows}
    assert by_key[("processed_events", "region")].cluster_rank == 2
    assert by_key[("anomalies", "severity")].cluster_rank == 1
    assert by_key[("raw_events", "ingested_at")].day_partition is True
    assert by_key[("raw_events", "ingested_at")].nullable is False
    assert by_key[("hourly_aggregates", "region")].nullable is True
    assert [r.position for r in rows if r.table_name == "anomalies"] == list(range(1, 10))


def test_expiry_drops_only_old_days(spark, small_tables):
    counts = warehouse.expire_partitions(spark, small_tables).collect()
    days = [r.day for r in counts]
    assert min(days) >= date(2025, 12, 15)
    raw = read_table(spark, small_tables, "raw_events")
    kept = raw.where(F.col("ingested_at") >= F.lit("2025-12-15T00:00:00Z").cast("timestamp")).count()
    assert sum(r.rows for r in counts if r.table_name == "raw_events") == kept


def test_backfill_rerun_adds_no_rows(spark, small_tables):
    store = Warehouse.fresh(spark, "test_backfill")
    store.create()
    bus = read_bus_messages(spark, small_tables)
    first = warehouse.backfill(store, bus)
    second = warehouse.backfill(store, bus)
    assert first == second
    assert store.table("raw_events").count() == first.audited
    assert store.table("processed_events").count() == first.processed
    assert first.messages == first.rejected + first.audited


def test_ingest_stream_equals_batch(spark, small_tables):
    streamed = streams.ingest_stream(spark, small_tables).drop("ingested_at")
    batch = jobs.audit_events(spark, small_tables).drop("ingested_at")
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_anomaly_stream_equals_batch(spark, small_tables):
    streamed = streams.anomaly_stream(spark, small_tables)
    batch = jobs.detect_anomalies(spark, small_tables)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_stream_ingestion_health_equals_batch_counts(spark, small_tables):
    streamed = streams.stream_ingestion_health(spark, small_tables)
    batch = reports.ingestion_counts(read_table(spark, small_tables, "raw_events"))
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_stored_refresh_matches_the_pure_refresh(spark, small_tables):
    stored = warehouse.stored_refresh(spark, small_tables)
    pure = jobs.refreshed_rollups(spark, small_tables)
    assert as_multiset(stored.collect()) == as_multiset(pure.collect())


def test_refreshing_again_changes_nothing(spark, small_tables):
    store = Warehouse.fresh(spark, "test_refresh_again")
    store.create()
    warehouse.load_archive(store, spark, small_tables, names=("processed_events", "hourly_aggregates"))
    assert warehouse.refresh(store, ARCHIVE_AS_OF, whole=True)
    first = as_multiset(store.table("hourly_aggregates").collect())
    assert warehouse.refresh(store, ARCHIVE_AS_OF)
    assert as_multiset(store.table("hourly_aggregates").collect()) == first


def test_expiring_again_drops_nothing(spark, small_tables):
    store = Warehouse.fresh(spark, "test_expire_again")
    store.create()
    warehouse.load_archive(store, spark, small_tables, names=("anomalies",))
    assert store.expire(ARCHIVE_AS_OF)["anomalies"]
    assert not any(store.expire(ARCHIVE_AS_OF).values())


def test_small_days_are_written_by_several_tasks(spark, small_tables):
    store = Warehouse.fresh(spark, "test_spread")
    store.create()
    store.append("processed_events", read_table(spark, small_tables, "processed_events"))
    files = spark.table(store.files("processed_events")).select("day", F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).alias("task"))
    assert files.select("task").distinct().count() > 1
    assert files.distinct().groupBy("day").count().where("count > 1").isEmpty()


def test_stream_rollups_conserve_valid_events(spark, small_tables):
    table = streams.stream_rollups(spark, small_tables)
    latest = rollups.latest_rollups(table)
    got = {r.event_type: r.n for r in latest.groupBy("event_type").agg(F.sum("event_count").alias("n")).collect()}
    want = {r.event_type: r["count"] for r in jobs.flatten_events(spark, small_tables)
            .groupBy("event_type").count().collect()}
    assert got == want
