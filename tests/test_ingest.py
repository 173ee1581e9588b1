"""Decoding, admission, validation and flattening of hand-built messages."""

import base64
import copy
import json

import pytest

from helpers import bus_frame
from tidewatch.operators.events import decode

# Made-up base events; each is valid and raises no anomaly.
READING = {"event_type": "iot_reading", "device_id": "sensor-001", "timestamp": "2024-01-31T00:30:00+00:00",
           "region": "us-east1",
           "payload": {"temperature_c": 22.5, "humidity_pct": 55.0, "pressure_hpa": 1013.0, "battery_pct": 80}}
LOG = {"event_type": "app_log", "service": "auth-service", "timestamp": "2024-01-31T00:30:00+00:00",
       "payload": {"level": "INFO", "message": "ok", "request_id": "req-100001", "user_id": "user-1",
                   "latency_ms": 40}}
PAYMENT = {"event_type": "transaction", "transaction_id": "txn-1000001", "timestamp": "2024-01-31T00:30:00+00:00",
           "payload": {"user_id": "user-1", "amount_usd": 80.0, "currency": "USD", "merchant": "merchant-1",
                       "payment_method": "card", "status": "approved", "region": "us-west1"}}


def changed(base, **payload):
    event = copy.deepcopy(base)
    for key, value in payload.items():
        if value is _DROP:
            event["payload"].pop(key, None)
        else:
            event["payload"][key] = value
    return event


_DROP = object()


def raw_row(text, message_id="x"):
    data = base64.b64encode(text.encode()).decode()
    return (message_id, "", data, None)


def test_decoded_text_is_kept_byte_for_byte(spark):
    text = '{"event_type":"app_log",  "timestamp":"2024-01-31T00:30:00Z","payload":{"message":"café \\t"}}'
    (got,) = decode(bus_frame(spark, [raw_row(text)])).collect()
    assert got.event_json == text


@pytest.mark.parametrize("text", ['{"a": 1}, {"b": 2}', '{"a": 1} x', '{"a": 1}], [{"b": 2}', '{"a": 1} {}'])
def test_text_after_the_event_makes_it_undecodable(spark, text):
    assert decode(bus_frame(spark, [raw_row(text)])).first().event is None
