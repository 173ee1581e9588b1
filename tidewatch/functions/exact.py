"""Exact sums, means and ratios rounded half away from zero.

Rollups and reports round money, temperatures and rates to a few places. Plain
``round(avg(x), 2)`` over doubles is not reproducible: the binary sum depends
on the order rows arrive in, and 1.005 is stored as 1.00499999... Here every
double counts as its shortest decimal form (Spark's cast from double to
decimal goes through that form), sums are exact decimals and a mean is rounded
from the exact quotient with integer arithmetic, so the result does not depend
on partitioning or on the order of the shuffle.

Aggregation happens in two steps so that Spark keeps partial (map-side)
aggregation: :func:`exact_sum_parts` / :func:`exact_mean_parts` give the
aggregate columns, and :func:`finish_sum` / :func:`finish_mean` turn them into
the rounded double after ``groupBy().agg()``. Values whose magnitude reaches
1e15, or sums that overflow, fall back to double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 17  # decimal places kept from each value's shortest decimal form
_LIMIT = 1e15  # largest magnitude summed exactly


def _decimal(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(_LIMIT), x.try_cast(f"decimal(38,{SCALE})"))


def _units(x: Column) -> Column:
    """``x`` in units of 10^-SCALE as an integral decimal(38,0)."""
    return (_decimal(x) * F.expr(f"1{'0' * SCALE}BD")).try_cast("decimal(38,0)")


def exact_sum_parts(x: Column, name: str) -> list[Column]:
    """Aggregate columns from which :func:`finish_sum` rounds the sum of ``x``."""
    return [
        F.try_sum(_decimal(x)).alias(f"{name}__dec"),
        F.count(_decimal(x)).alias(f"{name}__n"),
        F.count(x).alias(f"{name}__nx"),
        F.sum(x).alias(f"{name}__dbl"),
    ]


def finish_sum(name: str, places: int) -> Column:
    """Rounded sum from the columns of :func:`exact_sum_parts`; NULL when no value."""
    return F.expr(
        f"CASE WHEN {name}__nx = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {name}__n = {name}__nx AND {name}__dec IS NOT NULL "
        f"THEN CAST(round({name}__dec, {places}) AS DOUBLE) "
        f"ELSE round({name}__dbl, {places}) END"
    )


def exact_mean_parts(x: Column, name: str) -> list[Column]:
    """Aggregate columns from which :func:`finish_mean` rounds the mean of ``x``."""
    return [
        F.try_sum(_units(x)).alias(f"{name}__units"),
        F.count(_units(x)).alias(f"{name}__n"),
        F.count(x).alias(f"{name}__nx"),
        F.avg(x).alias(f"{name}__dbl"),
    ]


def finish_mean(name: str, places: int) -> Column:
    """Rounded mean from the columns of :func:`exact_mean_parts`; NULL when no value."""
    units, n = f"{name}__units", f"{name}__n"
    scale = 10**places
    denominator = f"try_multiply(CAST({n} AS DECIMAL(38,0)), {2 * 10**SCALE}BD)"
    numerator = (
        f"try_add(try_multiply(abs({units}), {2 * scale}BD), "
        f"try_multiply(CAST({n} AS DECIMAL(38,0)), {10**SCALE}BD))"
    )
    exact = f"(sign({units}) * ({numerator} div {denominator}) / {scale}D)"
    return F.expr(
        f"CASE WHEN {name}__nx = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {n} = {name}__nx AND {units} IS NOT NULL AND {numerator} IS NOT NULL "
        f"AND {denominator} IS NOT NULL THEN {exact} "
        f"ELSE round({name}__dbl, {places}) END"
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int, scale_by: int = 1) -> Column:
    """``numerator * scale_by / denominator`` for whole counts, rounded half away from zero.

    NULL when the denominator is zero or NULL.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,0)") * F.lit(scale_by)
    den = denominator.cast("decimal(38,0)")
    twice = F.try_add(F.try_multiply(F.abs(num), F.lit(2 * scale)), den)
    quotient = _integral_divide(twice, den * F.lit(2))
    return F.when(den > 0, F.signum(num) * quotient / F.lit(float(scale)))


def _integral_divide(a: Column, b: Column) -> Column:
    """Truncating division of two whole decimals (SQL ``div``)."""
    return F.call_function("div", a, b)


def additive_parts(x: Column, name: str) -> list[Column]:
    """Aggregate columns that add up: :func:`added_parts` combines those of several groups."""
    return [
        F.try_sum(_units(x)).alias(f"{name}__units"),
        F.count(_units(x)).alias(f"{name}__n"),
        F.count(x).alias(f"{name}__nx"),
        F.sum(x).alias(f"{name}__sum"),
    ]


def added_parts(name: str) -> list[Column]:
    """The columns of :func:`additive_parts` over several groups together, ready for :func:`finish_mean` and :func:`finish_total`."""
    units, n = F.col(f"{name}__units"), F.col(f"{name}__n")
    overflown = F.count_if(units.isNull() & (n > 0)) > 0
    return [
        F.when(~overflown, F.try_sum(units)).try_cast("decimal(38,0)").alias(f"{name}__units"),
        F.sum(n).alias(f"{name}__n"),
        F.sum(f"{name}__nx").alias(f"{name}__nx"),
        F.try_divide(F.sum(f"{name}__sum"), F.sum(f"{name}__nx")).alias(f"{name}__dbl"),
    ]


def finish_total(name: str, places: int) -> Column:
    """Rounded sum from the columns of :func:`added_parts`; NULL when no value."""
    units, n, nx = F.col(f"{name}__units"), F.col(f"{name}__n"), F.col(f"{name}__nx")
    step = F.expr(f"1{'0' * (SCALE - places)}BD")
    whole = _integral_divide(F.abs(units) + step / 2, step)
    exact = F.signum(units) * whole / F.lit(float(10**places))
    return F.when(nx > 0, F.when((n == nx) & units.isNotNull(), exact).otherwise(F.round(F.col(f"{name}__dbl") * nx, places)))
