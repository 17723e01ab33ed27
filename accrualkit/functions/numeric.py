"""Numeric conventions of the payout method."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from accrualkit.config import HOURS_PER_YEAR, RAY, SECONDS_PER_YEAR


def apy_from_ray(rate_per_second_ray: Column) -> Column:
    """Annual yield of a per-second growth factor scaled by 1e27.

    The factor compounds every second over a 365-day year:
    ``(rate / 1e27) ^ 31536000 - 1``.
    """
    return F.pow(rate_per_second_ray / F.lit(RAY), F.lit(float(SECONDS_PER_YEAR))) - F.lit(1.0)


def hourly_accrual(balance: Column, apy: Column) -> Column:
    """One hour of linear accrual: ``balance * apy / 8760``; NULL if either is NULL."""
    return balance * apy / F.lit(float(HOURS_PER_YEAR))


def exact_sum(amounts: Column, over: WindowSpec | None = None) -> Column:
    """Sum of token amounts, equal whatever order the rows come in.

    Amounts have six decimal places. They are added up as whole base units and
    turned into a double once, so partial sums of other tasks, a rerun or a
    late row can't move the result.  A sum above 9.2 * 10^12 tokens raises an
    error instead of losing units.
    """
    units = F.sum(F.rint(amounts * F.lit(1e6)).cast("long"))
    return (units if over is None else units.over(over)) / F.lit(1e6)


def money(col: Column) -> Column:
    """Round to cents, half away from zero."""
    return F.round(col, 2)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator``; NULL when the denominator is NULL or 0."""
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * numerator / denominator
    )
