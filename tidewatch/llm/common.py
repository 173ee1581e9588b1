"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import shared_root

SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where any executor can reread it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most_rows`` rows; larger ones are left to a shuffled join.

    The rows are counted, so pass a checkpointed frame of narrow rows.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are; pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key() -> Column:
    """What tells a document from others even if its doc_id is null or repeated; known ids sort first, in their order."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def with_key(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, whatever its columns are called, beside its :func:`row_key` as ``key``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("key"))
