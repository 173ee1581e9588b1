"""The whole system on one message stream, its alerts on a bus, and what a refresh rewrites."""

import json
import os
import uuid
from datetime import datetime, timedelta, timezone
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tidewatch.operators import anomalies
from tidewatch.plans import  warehouse
from tidewatch.sources.archive import read_table
from tidewatch.sources.tables import Warehouse
from tidewatch.streaming import queries


def folder_bus():
    """A message bus made up for the test: each task leaves its messages as one file in the topic's folder."""

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            with open(os.path.join(self.topic, uuid.uuid4().hex), "w") as out:
                for row in rows:
                    headers = {h["key"]: bytes(h["value"]).decode() for h in row.headers}
                    out.write(json.dumps([row.value, headers]) + "\n")
            return WriterCommitMessage()

    class FolderBus(DataSource):
        @classmethod
        def name(cls):
            return "folder_bus"

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    return FolderBus


def test_alerts_reach_a_message_bus(spark, small_tables, scratch):
    spark.dataSource.register(folder_bus())
    alerts = anomalies.alert_messages(read_table(spark, small_tables, "anomalies"))
    queries.publish(alerts, scratch, "first", "folder_bus")
    sent = [json.loads(line) for name in os.listdir(scratch) for line in open(os.path.join(scratch, name))]
    got = sorted((value, h["severity"], h["anomaly_type"], h["event_type"]) for value, h in sent)
    assert got == sorted(tuple(r) for r in alerts.collect())


def test_a_refresh_rewrites_only_the_hours_it_touches(spark):
    store = Warehouse.fresh(spark, "hours")
    store.create()
    clock = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)
    events = spark.createDataFrame([(h, m) for h in (7, 8, 9) for m in (5, 29)], "h int, m int").select(
        F.lit("app_log").alias("event_type"), F.make_timestamp(*map(F.lit, (2026, 3, 15)), "h", "m", F.lit(0), F.lit("UTC")).alias("event_time"),
        F.lit(clock).alias("ingested_at"), F.lit("made-up").alias("service"),
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in store.table("processed_events").schema if f.name not in events.columns]
    store.append("processed_events", events.select("*", *missing))
    assert warehouse.refresh(store, clock, lookback_minutes=180)
    assert store.table("hourly_aggregates").count() == 6
    before = {p["batch"] for p in store.partitions("hourly_aggregates") if p["batch"].startswith("rewritten")}
    assert warehouse.refresh(store, clock + timedelta(minutes=1), lookback_minutes=2)
    after = {p["batch"] for p in store.partitions("hourly_aggregates")}
    assert {b[-4:] for b in before} == {"-h07", "-h08", "-h09"} and before <= after
    assert {b[-4:] for b in after - before} == {"-h09"}
    assert store.table("hourly_aggregates").count() == 6
    assert not warehouse.refresh(store, clock + timedelta(days=1))
