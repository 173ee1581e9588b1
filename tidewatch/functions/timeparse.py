"""Strict ISO-8601 event timestamps.

An event timestamp is accepted only with a full date, ``T`` or a space,
hours, minutes and seconds, an optional fraction and an optional ``Z``,
``+hh:mm`` or ``+hhmm`` offset. Text without an offset is UTC. Spark's own
cast is far more lenient (it takes ``2024``, ``12:00:00`` and trailing zone
names), so the shape is checked first and the cast only converts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event timestamp.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def parse_iso_timestamp(text: Column) -> Column:
    """The UTC instant of ``text``, or NULL when it is not a strict ISO timestamp."""
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))
