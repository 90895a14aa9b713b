"""Keep the first row(s) of each key under a total order.

``row_number() <= k`` over a window lets Catalyst insert ``WindowGroupLimit``
on both sides of the shuffle: each map task already keeps only ``k`` rows per
key, so a hot key (many reloads of one product-day, one seller holding a third
of the rows) never sends more than ``k`` rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of every key group under ``order``.

    ``order`` must be a total order within a group for the result to be
    deterministic; callers append tie-breakers. When ``rank_column`` is given
    the 1-based place is kept under that name.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    place = rank_column or "__place"
    ranked = df.withColumn(place, F.row_number().over(window)).filter(F.col(place) <= n)
    return ranked if rank_column else ranked.drop(place)


def best_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """The row of every key group whose ``order`` values are the greatest (nulls are least).

    Keeps ``keys`` and ``columns`` (all, if not given). One running aggregate
    holds a single row per group, so input that comes sorted by the keys is not
    sorted again, however many rows a group has.
    """
    kept = [c for c in (df.columns if columns is None else columns) if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*kept), F.struct(*order)).alias("__best"))
    found = best.select(*keys, *[F.col("__best")[c].alias(c) for c in kept])
    return found.select(*df.columns) if columns is None else found


def top1(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    return top_n(df, keys, order, 1)
