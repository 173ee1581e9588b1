"""Erasing users from the stored tables. All events, users and payments here are made up for the test."""

from datetime import datetime, timezone

import pytest
from helpers import as_multiset, bus_frame, envelope
from pyspark.sql import functions as F

from tidewatch.plans import erasure
from tidewatch.schemas import BUS_MESSAGES, LAYOUTS, TABLES
from tidewatch.sources.tables import Warehouse

MONDAY = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)
TUESDAY = datetime(2026, 3, 10, 12, tzinfo=timezone.utc)


def payment(user, transaction):
    return {"event_type": "transaction", "transaction_id": transaction, "payload": {"user_id": user}}


def fill(spark, store):
    """Three payments of ann, each known to one table only, beside rows of others."""
    store.create(tables=(*TABLES, BUS_MESSAGES))
    messages = [
        envelope(payment("ann", "t1"), "1"), envelope(payment("ann", "t1"), "1"), envelope(payment("anna", "t8"), "2"),
        envelope(None, "3", raw='{"user_id": "ann", broken'), envelope(payment("bob", "t9"), "4", publish_time=None),
        ("5", "2026-03-10T09:00:00Z", "not base64", None), ("6", "2026-03-10T09:00:00Z", None, None),
    ]
    erasure.archive_messages(store, bus_frame(spark, messages))
    audit = [
        {"event_type": "transaction", "event_id": "t2", "raw_json": '{"user_id":"ann"}', "ingested_at": MONDAY},
        {"event_type": "app_log", "event_id": "t9", "raw_json": 'torn "ann" text', "ingested_at": MONDAY},
        {"event_type": "app_log", "event_id": "r1", "raw_json": '{"message":"ann was here"}', "ingested_at": TUESDAY},
    ]
    processed = [
        {"event_type": "transaction", "event_time": MONDAY, "ingested_at": MONDAY, "user_id": "ann", "transaction_id": "t3"},
        {"event_type": "app_log", "event_time": MONDAY, "ingested_at": MONDAY, "user_id": "ann", "transaction_id": ""},
        {"event_type": "app_log", "event_time": TUESDAY, "ingested_at": MONDAY, "user_id": None},
    ]
    about = {"timestamp": MONDAY, "anomaly_type": "HIGH_VALUE", "severity": "HIGH"}
    anomalies = [{"event_type": "transaction", "entity_id": e, **about} for e in ("t1", "t2", "t3", "t3", "t8", "t9", "")]
    anomalies.append({"event_type": "app_log", "entity_id": "t1", **about})
    for name, rows in {"raw_events": audit, "processed_events": processed, "anomalies": anomalies}.items():
        store.append(name, spark.createDataFrame(rows, LAYOUTS[name].read_schema))


def result(report):
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


@pytest.mark.parametrize("stopped_after", [None, "anomalies", "processed_events"])
def test_users_are_erased_everywhere_once(spark, monkeypatch, stopped_after):
    store = Warehouse.fresh(spark, "test_forget")
    fill(spark, store)
    others = {name: set(map(str, store.partitions(name))) for name in ("raw_events", "processed_events")}
    if stopped_after:
        erase = erasure._erase

        def stopping(warehouse, name, mark):
            erase(warehouse, name, mark)
            if name == stopped_after:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(erasure, "_erase", stopping)
            erasure.forget(store, ["ann"])
    report = result(erasure.forget(store, ["ann"]))
    left = {"bus_messages": (4, 2), "raw_events": (1, 0), "processed_events": (1, 0), "anomalies": (4, 0)}
    assert {name: counts[1:] for name, counts in report.items()} == left
    if not stopped_after:
        assert {name: counts[0] for name, counts in report.items()} == {"bus_messages": 3, "raw_events": 2, "processed_events": 2, "anomalies": 4}
    kept = store.table("anomalies").select("event_type", "entity_id")
    assert as_multiset(kept.collect()) == [("app_log", "t1"), ("transaction", ""), ("transaction", "t8"), ("transaction", "t9")]
    for name, before in others.items():
        tuesday = {p for p in map(str, store.partitions(name)) if "3, 10" in p}
        assert tuesday and tuesday <= before
    assert all(counts == (0, *left[name]) for name, counts in result(erasure.forget(store, ["ann"])).items())


def test_no_file_keeps_an_erased_user(spark):
    store = Warehouse.fresh(spark, "test_forget_files")
    fill(spark, store)
    erasure.forget(store, ["ann"])
    assert spark.table(store.files("processed_events")).where(F.col("user_id") == "ann").isEmpty()
    assert spark.table(store.files("raw_events")).where(F.col("raw_json").contains('"ann"')).isEmpty()
