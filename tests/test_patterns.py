"""Patterns over many events against plain loops, on made-up rows."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from statistics import median

from pyspark.sql import functions as F

from tidewatch.operators import patterns

NOW = datetime(2026, 3, 15, 9, 30, tzinfo=timezone.utc)


def test_messages_that_differ_in_ids_share_a_template(spark):
    messages = ["user 12 failed", "user  13\tfailed\n", "user x1 Failed", "user x failed", None, "", " ", "é 5é <*>"]
    rows = [("app_log", "ERROR", "s", m, NOW + timedelta(hours=i)) for i, m in enumerate(messages)]
    rows += [("app_log", "error", "s", "1", NOW), ("transaction", "ERROR", "s", "1", NOW), ("app_log", "ERROR", None, "1", NOW)]
    frame = spark.createDataFrame(rows, "event_type string, log_level string, service string, message string, event_time timestamp")
    found = {(r.service, r.template): (r.errors, (r.last_seen - r.first_seen).seconds // 3600) for r in patterns.error_templates(frame).collect()}
    assert found == {("s", "user <*> failed"): (2, 1), ("s", "user <*> Failed"): (1, 0), ("s", "user x failed"): (1, 0),
                     ("s", ""): (3, 2), ("s", "é <*> <*>"): (1, 0), (None, "<*>"): (1, 0)}


def test_large_payments_after_small_ones(spark):
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        user = draw.choice(["", None, "u1", "u2", "u3", "u4"])
        at = NOW - timedelta(hours=draw.randrange(24 * 12), minutes=draw.choice([0, 0, 30]))
        rows.append(("transaction", user, draw.choice(["", None, f"t{draw.randrange(900)}"]), draw.choice([None, 50.0, 50.01, 3.0, 2000.0, 2000.01, 9e3]), at))
    rows += draw.sample(rows, 200)
    paid = {r[1:] for r in rows if r[1] and r[2] and r[3] is not None}
    want = set()
    for user, name, amount, at in paid:
        tries = [(n, t) for u, n, a, t in paid if u == user and a <= 50 and at - timedelta(hours=24) <= t < at]
        if amount > 2000 and len({n for n, _ in tries}) >= 3:
            want.add((user, name, at.timestamp(), amount, len({n for n, _ in tries}), min(t for _, t in tries).timestamp()))
    frame = spark.createDataFrame(rows, "event_type string, user_id string, transaction_id string, amount_usd double, event_time timestamp")
    found = [(r[0], r[1], r[2].timestamp(), r[3], r[4], r[5].timestamp()) for r in patterns.card_testing(frame).collect()]
    assert len(found) == len(want) > 10 and set(found) == want


def drifts(series):
    hours = sorted(series)
    if len(hours) < 25:
        return
    baseline, up, down = median(series[h] for h in hours[:25]), 0.0, 0.0
    for h in hours[25:]:
        up, down = max(0, up + min(5, series[h] - baseline - 2.5)), max(0, down + min(5, baseline - series[h] - 2.5))
        if max(up, down) > 25:
            yield h, "up" if up > 25 else "down", baseline, round(max(up, down), 6)
            up = down = 0.0


def test_drift_is_found_alike_at_once_and_in_slices(spark):
    draw = random.Random(2)
    made = {(f"d{d}", h): 20 + draw.gauss(0, 1) + d * h / 40 * (-1) ** d + 500 * (h == 50) for d in range(5) for h in range(0, 300 if d else 24, draw.choice([1, 2]))}
    hours = spark.createDataFrame([(d, NOW + timedelta(hours=h), x) for (d, h), x in made.items()], "device_id string, hour timestamp, x double")
    want = {(d, (NOW + timedelta(hours=h)).timestamp(), *rest) for d in {d for d, _ in made} for h, *rest in drifts({h: x for (e, h), x in made.items() if e == d})}
    rows = lambda frame: {(r.device_id, r.detected_at.timestamp(), r.direction, r.baseline, round(r.score, 6)) for r in frame.select("device_id", F.inline("drifts")).collect()}
    assert rows(patterns.follow_drift(hours)) == want and {w[2] for w in want} == {"up", "down"}
    states, found = None, set()
    for lo, hi in ((0, 10), (10, 77), (77, 78), (78, 400)):
        part = hours.where((F.col("hour") >= F.lit(NOW + timedelta(hours=lo))) & (F.col("hour") < F.lit(NOW + timedelta(hours=hi))))
        states = patterns.follow_drift(part, states).checkpoint()
        found |= rows(states)
    assert found == want


def test_silent_devices_count_with_their_last_value(spark):
    draw = random.Random(3)
    rows = [("iot_reading", draw.choice(["a", "b", "c", None]), NOW - timedelta(seconds=draw.choice([30, 60]) * draw.randrange(-3, 300)),
             NOW + timedelta(seconds=draw.randrange(3)), draw.choice([None, float(draw.randrange(40))])) for _ in range(60)]
    frame = spark.createDataFrame(rows + rows[:20], "event_type string, device_id string, event_time timestamp, ingested_at timestamp, temperature_c double")
    want = []
    for m in range(121):
        at, values, filled = NOW - timedelta(minutes=120 - m), [], 0
        for device in "abc":
            known = [(t, i, x) for _, d, t, i, x in rows if d == device and x is not None and t <= at]
            if known and at - max(known)[0] <= timedelta(minutes=15):
                values.append(max(known)[2])
                filled += at - max(known)[0] >= timedelta(seconds=60)
        want.append((at.timestamp(), len(values), filled, sum(values) / len(values) if values else None))
    found = patterns.filled_trend(frame, NOW).orderBy("minute").collect()
    assert Counter((r[0].timestamp(), *r[1:]) for r in found) == Counter(want) and any(w[1] == 3 for w in want)
