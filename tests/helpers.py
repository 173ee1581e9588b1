"""Small builders for hand-made test input."""

import base64
import json
import math

from tidewatch.schemas import ENVELOPE


def envelope(event, message_id="1", publish_time="2026-03-15T09:00:00Z", source="sim", raw=None):
    """One bus message row holding ``event`` (a dict, or raw text when ``raw`` is given)."""
    text = raw if raw is not None else json.dumps(event)
    data = base64.b64encode(text.encode("utf-8")).decode("ascii")
    return (message_id, publish_time, data, {"event_type": None, "source": source})


def bus_frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if hasattr(value, "tzinfo") and hasattr(value, "timestamp"):
        return round(value.timestamp(), 6)
    return value


def as_multiset(rows):
    norm = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(norm, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
