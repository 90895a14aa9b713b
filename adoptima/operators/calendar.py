"""Calendar-day lags and trailing means per series.

A lag of N days is the value on the row dated exactly N calendar days
earlier, not N rows earlier; a missing day, or a missing value on that day,
falls back to the row's own value. A trailing mean covers days d-N .. d-1 and
divides by the values present. Both are written as ``RANGE`` frames over the
date of one window, so any number of them share one shuffle, one sort and one
``Window`` operator, and no self-join is needed. The rows leave it sorted by
series and date, which later steps build on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lag:
    source: str
    target: str
    days: int


@dataclass(frozen=True)
class TrailingMean:
    source: str
    target: str
    days: int


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _frame_sql(keys: Sequence[str], date_column: str, start: int, end: int) -> str:
    partition = ", ".join(_quote(k) for k in keys)
    return (
        f"PARTITION BY {partition} ORDER BY {_quote(date_column)} "
        f"RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING"
    )


def feature_sql(keys: Sequence[str], date_column: str, spec: Lag | TrailingMean) -> str:
    """The SQL of one feature: a ``RANGE`` frame over the date, falling back to today."""
    source = _quote(spec.source)
    if isinstance(spec, Lag):
        earlier = f"max({source}) OVER ({_frame_sql(keys, date_column, spec.days, spec.days)})"
    else:
        earlier = f"avg({source}) OVER ({_frame_sql(keys, date_column, spec.days, 1)})"
    return f"coalesce({earlier}, {source}) AS {_quote(spec.target)}"


def add_calendar_features(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    features: Iterable[Lag | TrailingMean],
) -> DataFrame:
    """Add every lag and trailing mean in one projection over one window.

    ``keys`` identify a series and ``date_column`` is a ``DATE``. The input
    should hold one row per series and day; several rows of one day would
    each see the same earlier values. All frames share one partitioning and
    ordering, so they plan as one shuffle, one sort and one ``Window``
    operator; they are written as one ``selectExpr`` so that planning stays
    cheap however many features there are.
    """
    return df.selectExpr("*", *[feature_sql(keys, date_column, spec) for spec in features])


def calendar_lag(
    df: DataFrame, keys: Sequence[str], date_column: str, source: str, days: int,
    target: str | None = None,
) -> DataFrame:
    target = target or f"{source}_lag{days}"
    return add_calendar_features(df, keys, date_column, [Lag(source, target, days)])


def trailing_mean(
    df: DataFrame, keys: Sequence[str], date_column: str, source: str, days: int,
    target: str | None = None,
) -> DataFrame:
    target = target or f"{source}_avg{days}"
    return add_calendar_features(df, keys, date_column, [TrailingMean(source, target, days)])
