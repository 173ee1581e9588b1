"""Number formatting for anomaly descriptions.

Descriptions print measures the way the event producer wrote them: JSON
integers without a point, other numbers as the shortest decimal that reads
back as the same double, in positional form between 1e-4 and 1e16 and in
``1e+16`` form outside it. Spark casts doubles to text in Java's style
(``1.0E7`` from 1e7 on), so the exponent form is rewritten here with string
functions. Money uses two places, correctly rounded from the exact double with
ties to even, which Java's ``DecimalFormat`` pattern ``0.00`` provides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _strip_zeros(text: Column) -> Column:
    """Drop trailing fraction zeros, keeping one digit after the point."""
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")


def _python_exponent(java: Column) -> Column:
    """Java's ``1.5E-5`` / ``1.0E16`` written as ``1.5e-05`` / ``1e+16``."""
    text = F.regexp_replace(java, r"\.0E", "E")
    text = F.regexp_replace(text, r"E(-?)([0-9])$", "E$10$2")
    text = F.regexp_replace(text, "E-", "e-")
    return F.regexp_replace(text, "E", "e+")


def float_text(x: Column) -> Column:
    """Shortest decimal text of a double, positional from 1e-4 up to 1e16.

    Spark's cast to text matches it from 1e-3 to 1e7. Between 1e7 and 1e16 and
    between 1e-4 and 1e-3, casting to a decimal (which goes through the same
    shortest digits) and dropping trailing zeros gives the positional form;
    further out only the exponent notation differs.
    """
    size = F.abs(x)
    java = x.cast("string")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when((size == 0) | ((size >= 1e-3) & (size < 1e7)), java)
        .when((size >= 1e7) & (size < 1e16), _strip_zeros(x.cast("decimal(38,12)").cast("string")))
        .when((size >= 1e-4) & (size < 1e-3), _strip_zeros(x.cast("decimal(38,25)").cast("string")))
        .otherwise(_python_exponent(java))
    )


def json_number_text(value: Column, integer: Column, sent: Column) -> Column:
    """A JSON number as sent: integers without a point, others via :func:`float_text`.

    ``sent`` is the number's own text, which is only read where ``value``, a
    double, may have lost digits of an integer.
    """
    return (
        F.when((F.abs(value) >= 2.0**53) & sent.rlike("^-?[0-9]+$"), sent)
        .when(integer, value.cast("bigint").cast("string"))
        .otherwise(float_text(value))
    )


def money_text(x: Column) -> Column:
    """Two places, correctly rounded from the exact double, ties to even."""
    return F.call_function("format_number", x, F.lit("0.00"))
