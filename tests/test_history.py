"""Jobs that go on from stored state, changed limits, and streams that watch the tables, on made-up events."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset
from tidewatch.operators import anomalies
from tidewatch.plans import jobs
from tidewatch.schemas import ANOMALIES, PROCESSED_EVENTS
from tidewatch.sources.archive import read_table
from tidewatch.streaming import jobs as streams
from tidewatch.streaming import queries

NOW = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)


def events(spark, rows, **columns):
    """Processed events of (event_type, minutes ago, ingested minutes ago) with the given further columns."""
    frame = spark.createDataFrame([(t, NOW - timedelta(minutes=a), NOW - timedelta(minutes=i)) for t, a, i in rows], "event_type string, event_time timestamp, ingested_at timestamp")
    made = {f.name: F.lit(columns.get(f.name)).cast(f.dataType) for f in PROCESSED_EVENTS.schema if f.name not in frame.columns}
    return frame.withColumns(made).select(*PROCESSED_EVENTS.columns)


def test_events_are_judged_by_the_limits_of_their_time(spark, small_tables):
    processed = read_table(spark, small_tables, "processed_events")
    limits = lambda *rows: spark.createDataFrame(list(rows), anomalies.RULE_VERSION)
    first, second, third = jobs.LIMIT_HISTORY
    alone = anomalies.redetect_versions(processed, limits(first))
    assert as_multiset(alone.drop("rule_version").collect()) == as_multiset(anomalies.redetect(processed).collect())
    change = second[1]
    at = lambda when: events(spark, [("transaction", (NOW - when).total_seconds() / 60, 0)], amount_usd=1600.0, transaction_id="t")
    both = at(change).unionByName(at(change - timedelta(microseconds=1)))
    rows = anomalies.redetect_versions(both, limits(third, first, second)).collect()
    assert [(r.rule_version, r.threshold, r.description) for r in rows] == [(2, 1500.0, "Transaction $1600.00 exceeds threshold $1500.0")]
    with pytest.raises(ValueError, match="same time"):
        anomalies.redetect_versions(processed, limits(first, second, second))


def test_tuned_limits_leave_a_fortieth_on_each_side(spark, small_tables):
    processed = read_table(spark, small_tables, "processed_events")
    bands = {"temperature_c": (-10, 50), "humidity_pct": (10, 95), "pressure_hpa": (980, 1050), "amount_usd": (float("-inf"), 2000)}
    values = {}
    for r in processed.collect():
        for measure in bands:
            if r.event_type == ("transaction" if measure == "amount_usd" else "iot_reading") and r[measure] is not None:
                values.setdefault((r.region, measure), []).append(r[measure])
    want = []
    for (region, measure), x in values.items():
        x.sort()
        k, (lo, hi) = 1 + len(x) // 40, bands[measure]
        low, high = None if measure == "amount_usd" else x[k - 1], x[len(x) - k]
        out = lambda a, b: sum(v < a or v > b for v in x)
        want.append((region, measure, len(x), low, high, out(lo, hi), out(float("-inf") if low is None else low, high)))
    assert as_multiset(anomalies.tuned_limits(processed).collect()) == as_multiset(want)


def test_one_alert_a_slot_whatever_the_batches(spark, tmp_path):
    draw = random.Random(6)
    rows = [(draw.choice(["iot_reading", "app_log"]), draw.choice("ab"), NOW + timedelta(seconds=draw.randrange(-4000, 4000)), draw.choice(["r", "q"]),
             draw.choice(["HIGH", "CRITICAL", "LOW", "high"]), None, None, None, "") for _ in range(300)]
    for part in range(3):
        spark.createDataFrame(rows[part::3], ANOMALIES.read_schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/anomalies")
    want = {(*r[:2], *r[3:5], r[2].timestamp() // 600) for r in rows if r[4] in ("HIGH", "CRITICAL")}

    def sent():
        query = queries.start_quiet_alerts(spark, f"{tmp_path}/anomalies", f"{tmp_path}/alerts", f"{tmp_path}/checkpoint", trigger={"availableNow": True}, max_files_per_trigger=1)
        query.awaitTermination()
        bodies = [json.loads(r.value) for r in spark.read.schema("value string").json(f"{tmp_path}/alerts").collect()]
        return Counter((*[b[c] for c in ("event_type", "entity_id", "anomaly_type", "severity")], datetime.fromisoformat(b["timestamp"]).timestamp() // 600) for b in bodies)

    assert sent() == Counter(want)
    spark.createDataFrame(rows[:50], ANOMALIES.read_schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/anomalies")
    assert sent() == Counter(want)
