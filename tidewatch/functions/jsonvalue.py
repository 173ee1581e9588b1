"""Typed access to members of a decoded JSON event held as a VARIANT.

``from_json`` maps a missing key, an explicit null and a wrongly typed value
to the same NULL, but the ingestion rules treat them differently. A variant
keeps the difference: ``schema_of_variant`` of a member is NULL when the key
is absent, ``VOID`` for a JSON null, and otherwise the stored type
(``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``,
``OBJECT<...>``, ``ARRAY<...>``). ``try_variant_get`` coerces (``"12"`` reads
as 12.0, ``true`` as 1.0), so numeric reads always check the kind first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")


def json_member(doc: Column, path: str) -> Column:
    """The member at ``path`` as a variant; NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_kind(member: Column) -> Column:
    """Type name of a member variant: NULL absent, ``VOID`` null, else its type."""
    return F.schema_of_variant(member)


def is_integer_kind(kind: Column) -> Column:
    """True for JSON numbers written without a fraction or exponent."""
    return kind.isin(*_INTEGER_KINDS)


def is_number_kind(kind: Column) -> Column:
    """True for any JSON number."""
    return is_integer_kind(kind) | kind.isin(*_FLOAT_KINDS) | kind.startswith("DECIMAL")


def json_text(doc: Column, path: str) -> Column:
    """The member as text: strings unchanged, other values as JSON text, NULL if absent or null."""
    return F.try_variant_get(doc, path, "string")


def json_string(doc: Column, path: str) -> Column:
    """The member when it is a JSON string, else NULL."""
    member = json_member(doc, path)
    return F.when(json_kind(member) == F.lit("STRING"), F.try_variant_get(member, "$", "string"))
