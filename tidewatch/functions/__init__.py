"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in Spark functions,
so the expressions stay inside whole-stage code generation: no Python UDF is
ever evaluated per row.
"""

from tidewatch.functions.clock import (
    as_timestamp,
    minute_start,
    utc_date,
    utc_hour,
    whole_seconds_between,
)
from tidewatch.functions.exact import (
    exact_mean_parts,
    exact_sum_parts,
    finish_mean,
    finish_sum,
    rounded_ratio,
)
from tidewatch.functions.jsonvalue import (
    is_integer_kind,
    is_number_kind,
    json_kind,
    json_member,
    json_text,
)
from tidewatch.functions.text import float_text, json_number_text, money_text
from tidewatch.functions.timeparse import ISO_TIMESTAMP_PATTERN, parse_iso_timestamp

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "as_timestamp",
    "exact_mean_parts",
    "exact_sum_parts",
    "finish_mean",
    "finish_sum",
    "float_text",
    "is_integer_kind",
    "is_number_kind",
    "json_kind",
    "json_member",
    "json_number_text",
    "json_text",
    "minute_start",
    "money_text",
    "parse_iso_timestamp",
    "rounded_ratio",
    "utc_date",
    "utc_hour",
    "whole_seconds_between",
]
