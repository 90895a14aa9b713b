"""Scalar column expressions shared by the plans.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Exact rounding uses decimal arithmetic and integral division: Spark's
``round`` on a decimal rounds half away from zero, and ``div`` on decimals
truncates an exact quotient, so no double ever decides a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(column: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Bound a value; a missing value stays missing."""
    result = column
    if lower is not None:
        result = F.when(result < F.lit(lower), F.lit(lower)).otherwise(result)
    if upper is not None:
        result = F.when(result > F.lit(upper), F.lit(upper)).otherwise(result)
    return result


def nan_to_null(column: Column) -> Column:
    """NaN becomes null (the column is referenced once, so expressions stay small)."""
    return F.nanvl(column.cast("double"), F.lit(None).cast("double"))


def numeric_or_zero(column: Column) -> Column:
    """A missing, NaN or non-numeric value reads as 0.0 (as a double)."""
    return F.coalesce(nan_to_null(column.try_cast("double")), F.lit(0.0))


def bounded(column: Column, lower: float, upper: float) -> Column:
    """Clip a value known to be non-null (``least``/``greatest`` skip nulls)."""
    return F.least(F.greatest(column, F.lit(lower)), F.lit(upper))


def optional_numeric(columns: Sequence[str], name: str) -> Column:
    """``numeric_or_zero`` of a column, or 0.0 when the column is absent."""
    return numeric_or_zero(F.col(name)) if name in columns else F.lit(0.0)


def row_mean_rate(values: Sequence[Column]) -> Column:
    """Row-wise mean of the present values, 0 if none, clipped to [0, 1]."""
    present = F.array_compact(F.array(*[nan_to_null(v.try_cast("double")) for v in values]))
    total = F.aggregate(present, F.lit(0.0), lambda so_far, value: so_far + value)
    mean = F.when(F.size(present) > 0, total / F.size(present)).otherwise(F.lit(0.0))
    return clip(mean, 0.0, 1.0)


def integral_divide(left: Column, right: Column) -> Column:
    """Exact truncating division of two decimals, as a long (SQL ``div``)."""
    return F.call_function("div", left, right)


def ratio_percent_rounded(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero to an integer.

    Exact for decimals: with ``q = |n| * 200 + d`` the rounded magnitude is
    ``q div (2 d)`` for a positive denominator; the numerator's sign is applied
    afterwards.
    """
    magnitude = (F.abs(numerator) * 200 + denominator).cast("decimal(38,4)")
    quotient = integral_divide(magnitude, (denominator * 2).cast("decimal(38,4)"))
    return F.when(numerator < 0, -quotient).otherwise(quotient)


def half_ratio_cents(numerator: Column, units: Column) -> Column:
    """``numerator / units / 2`` rounded half away from zero to 2 places, exactly.

    Returns a ``decimal(17,2)``; ``units`` must be positive.
    """
    scaled = (F.abs(numerator) * 100 + units).cast("decimal(38,4)")
    cents = integral_divide(scaled, (units * 2).cast("decimal(38,4)"))
    signed = F.when(numerator < 0, -cents).otherwise(cents)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(17,2)")
