"""Anomaly rules, severity grading, descriptions and alerts on hand-built events."""

import json

import pytest

from helpers import bus_frame, envelope
from test_ingest import LOG, PAYMENT, READING, _DROP, changed
from tidewatch.operators import anomalies
from tidewatch.operators.events import decode, with_fields

AS_OF = "2026-03-15T09:30:00+00:00"


def detect(spark, events):
    rows = [envelope(e, message_id=str(i)) for i, e in enumerate(events)]
    return anomalies.detect(with_fields(decode(bus_frame(spark, rows))), AS_OF).collect()


@pytest.mark.parametrize(
    "temperature, severity, threshold",
    [(-10, None, None), (50, None, None), (50.01, "LOW", 50.0), (57.5, "LOW", 50.0), (57.51, "MEDIUM", 50.0),
     (72.5, "MEDIUM", 50.0), (80, "HIGH", 50.0), (95, "HIGH", 50.0), (95.01, "CRITICAL", 50.0),
     (-50, "HIGH", -10.0)],
)
def test_temperature_grading(spark, temperature, severity, threshold):
    hits = detect(spark, [changed(READING, temperature_c=temperature)])
    if severity is None:
        assert hits == []
    else:
        (hit,) = hits
        assert (hit.severity, hit.threshold, hit.anomaly_type) == (severity, threshold, "threshold:temperature_c")


def test_reading_descriptions_print_values_as_sent(spark):
    hits = detect(spark, [changed(READING, temperature_c=52), changed(READING, temperature_c=52.0),
                          changed(READING, temperature_c=57.51)])
    assert sorted(h.description for h in hits) == [
        "temperature_c=52 outside [-10,50] on sensor-001",
        "temperature_c=52.0 outside [-10,50] on sensor-001",
        "temperature_c=57.51 outside [-10,50] on sensor-001",
    ]


def test_three_hits_from_one_reading(spark):
    hits = detect(spark, [changed(READING, temperature_c=90, humidity_pct=120, pressure_hpa=900)])
    got = sorted((h.anomaly_type, h.severity) for h in hits)
    assert got == [("threshold:humidity_pct", "MEDIUM"), ("threshold:pressure_hpa", "CRITICAL"),
                   ("threshold:temperature_c", "HIGH")]


def test_error_log_quotes_120_characters(spark):
    message = "x" * 200
    (hit,) = detect(spark, [changed(LOG, level="ERROR", message=message, latency_ms=None)])
    assert hit.description == "ERROR in auth-service: " + "x" * 120
    assert (hit.severity, hit.raw_value, hit.threshold, hit.region) == ("HIGH", None, None, "")


def test_invalid_error_log_still_raises(spark):
    (hit,) = detect(spark, [changed(LOG, level="ERROR", message="")])
    assert hit.description == "ERROR in auth-service: "


def test_missing_timestamp_uses_clock_and_bad_one_drops(spark):
    no_ts = changed(LOG, level="ERROR")
    no_ts.pop("timestamp")
    bad_ts = dict(changed(LOG, level="ERROR"), timestamp="yesterday")
    hits = detect(spark, [no_ts, bad_ts])
    assert len(hits) == 1
    assert hits[0].timestamp.timestamp() == 1773567000.0


@pytest.mark.parametrize(
    "amount, merchant, expected",
    [
        (2000, "m", []),
        (2000.01, "m", [("high_value_transaction", "HIGH")]),
        (10000, "m", [("high_value_transaction", "HIGH")]),
        (10000.01, "Unknown", [("high_value_transaction", "CRITICAL"), ("suspicious_merchant", "MEDIUM")]),
        (_DROP, "Unknown", [("suspicious_merchant", "MEDIUM")]),
        ("abc", "Unknown", [("suspicious_merchant", "MEDIUM")]),
        (50, " Unknown", []),
    ],
)
def test_payment_rules(spark, amount, merchant, expected):
    hits = detect(spark, [changed(PAYMENT, amount_usd=amount, merchant=merchant)])
    assert sorted((h.anomaly_type, h.severity) for h in hits) == expected
    for h in hits:
        assert h.region == ""
        if h.anomaly_type == "suspicious_merchant":
            assert h.raw_value == (0.0 if amount is _DROP else None if amount == "abc" else float(amount))


def test_money_is_rounded_half_even_from_the_double(spark):
    (hit,) = detect(spark, [changed(PAYMENT, amount_usd=2000.125)])
    assert hit.description == "Transaction $2000.12 exceeds threshold $2000.0"


def test_alert_bodies_round_trip(spark):
    hits = detect(spark, [changed(PAYMENT, amount_usd=12000, merchant="Unknown")])
    frame = spark.createDataFrame(hits)
    alerts = anomalies.alert_messages(frame).collect()
    assert len(alerts) == 1
    body = json.loads(alerts[0].value)
    assert set(body) == {"event_type", "entity_id", "timestamp", "anomaly_type", "severity", "description",
                         "raw_value", "threshold", "region"}
    assert body["threshold"] == 2000.0 and body["severity"] == "CRITICAL"
    assert alerts[0].severity == "CRITICAL" and alerts[0].event_type == "transaction"


def test_redetect_matches_stream_rules_on_processed_rows(spark, small_tables):
    from tidewatch.plans import jobs
    rows = jobs.redetect_history(spark, small_tables)
    assert rows.where("severity not in ('LOW','MEDIUM','HIGH','CRITICAL')").count() == 0
    assert rows.where("anomaly_type = 'error_log' and severity <> 'HIGH'").count() == 0


@pytest.mark.parametrize("sent", ["9007199254740993", "99999999999999999999", "-" + "9" * 40])
def test_large_integers_print_as_sent(spark, sent):
    text = '{"event_type": "iot_reading", "timestamp": "2026-03-15T09:00:00Z", "device_id": "d", "payload": {"pressure_hpa": %s}}'
    bus = bus_frame(spark, [envelope(None, raw=text % sent)])
    found = anomalies.detect(with_fields(decode(bus)), "2026-03-15T09:30:00Z").first()
    assert found.description.startswith(f"pressure_hpa={sent} outside")
