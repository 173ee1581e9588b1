"""Telling which stored rows are about given users.

Each function marks the rows of one table in a column ``forgotten``, never
NULL, and keeps all other columns as they are.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.events import decode, decode_text
from tidewatch.schemas import ENVELOPE


def names_user(text: Column, users: Collection[str]) -> Column:
    """Whether the id of one of ``users`` stands in ``text`` directly between double quotes, valid JSON or not."""
    named = reduce(Column.__or__, [F.contains(text, F.lit(f'"{user}"')) for user in users], F.lit(False))
    return F.coalesce(named, F.lit(False))


def mark_messages(messages: DataFrame, users: Collection[str]) -> DataFrame:
    """Bus messages whose decoded body names a user."""
    return messages.withColumn("forgotten", names_user(decode_text(F.col("data")), users))


def mark_audit(raw_events: DataFrame, users: Collection[str]) -> DataFrame:
    """Audit rows whose event text names a user."""
    return raw_events.withColumn("forgotten", names_user(F.col("raw_json"), users))


def mark_processed(processed: DataFrame, users: Collection[str]) -> DataFrame:
    """Processed events of a user."""
    return processed.withColumn("forgotten", F.coalesce(F.col("user_id").isin(*users), F.lit(False)))


def payments_of(messages: DataFrame, raw_events: DataFrame, processed: DataFrame, users: Collection[str]) -> DataFrame:
    """The ids of all payments that a row about ``users`` names, each once, in ``payment``."""
    sent = decode(mark_messages(messages, users).where("forgotten").select(*ENVELOPE.names))
    audited = mark_audit(raw_events, users).where("forgotten AND event_type = 'transaction'")
    stored = mark_processed(processed, users).where("forgotten")
    ids = [
        sent.select(F.try_variant_get("event", "$.transaction_id", "string").alias("payment")),
        audited.select(F.col("event_id").alias("payment")),
        stored.select(F.col("transaction_id").alias("payment")),
    ]
    return reduce(DataFrame.unionByName, ids).where("payment <> ''").distinct()


def mark_anomalies(anomalies: DataFrame, payments: DataFrame) -> DataFrame:
    """Anomalies of one of ``payments``, which has each id once."""
    same = (F.col("event_type") == "transaction") & (F.col("entity_id") == F.col("payment"))
    return anomalies.join(payments, same, "left").withColumn("forgotten", F.col("payment").isNotNull()).drop("payment")
