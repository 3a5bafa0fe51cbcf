"""Exact rounding helpers for shares, percentages and crore amounts.

Percentages and crore amounts are rounded half up in exact integer or decimal
arithmetic and only turned into doubles at the end, so an exact tie always
rounds the same way whatever the engine's floating-point behaviour.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rupees per crore (1e7) as a decimal factor.
PER_CRORE = Decimal("0.0000001")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers or integral decimals."""
    return (a - F.pmod(a, b)) / b


def ratio_half_up(num: Column | str, den: Column | str, scale: int, places: int) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, as a double.

    ``num`` and ``den`` are non-negative integer counts; the result is NULL
    when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    unit = 10 ** places
    a = num * F.lit(2 * scale * unit) + den
    b = den * F.lit(2)
    q = _floor_div(a, b)
    return F.when(den > 0, (q / F.lit(unit)).cast("double"))


def pct1(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half up to one place."""
    return ratio_half_up(num, den, 100, 1)


def to_crore(value: Column | str, places: int) -> Column:
    """A rupee amount in crore (1e7), rounded half up to ``places`` decimals, as a double."""
    return F.round(_col(value) * F.lit(PER_CRORE), places).cast("double")


def weighted_pct1(weighted_tenths_sum: Column | str, weight_sum: Column | str) -> Column:
    """Re-weighted percentage from per-part percentages given in tenths.

    ``weighted_tenths_sum`` is the sum of ``weight * round(pct * 10)`` over the
    parts and ``weight_sum`` the sum of the weights; the result is their ratio
    in percent, rounded half up to one place.
    """
    return ratio_half_up(weighted_tenths_sum, weight_sum, 1, 0) / F.lit(10.0)


def pct_tenths(pct: Column | str) -> Column:
    """A one-place percentage as an exact integer number of tenths."""
    return F.round(_col(pct).cast("decimal(20,1)") * F.lit(10), 0).cast("decimal(38,0)")


def hhi_from_counts(sum_sq: Column | str, total: Column | str) -> Column:
    """Herfindahl-Hirschman index ``10000 * sum_sq / total**2`` rounded half up to one place."""
    total_c = _col(total).cast("decimal(38,0)")
    return ratio_half_up(_col(sum_sq), total_c * total_c, 10000, 1)


def band(index: Column | str, high: float, moderate: float, labels=("High", "Moderate", "Low")) -> Column:
    """Concentration band of an index: above ``high``, from ``moderate`` to ``high``, or below."""
    c = _col(index)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > high, F.lit(labels[0]))
            .when(c >= moderate, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))
