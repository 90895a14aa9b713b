"""Expanding rows over a grid of candidate values.

The candidates are a tiny broadcast table, so the expansion stays in the same
stage as its input. Unlike ``explode``, such a join keeps not only the input's
partitioning but also its order: rows sorted by product stay sorted, and the
pick that follows needs neither a shuffle nor a sort of all the scenarios.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.operators.joins import join_dimension


def grid_array(values: Iterable[int]) -> Column:
    values = list(values)
    if not values:
        raise ValueError("the candidate grid is empty")
    if values == list(range(values[0], values[-1] + 1)) and len(values) > 2:
        return F.sequence(F.lit(values[0]), F.lit(values[-1]))
    return F.array(*[F.lit(int(v)) for v in values])


def expand_rows(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every row of ``df`` next to every row of ``candidates``, a small table; ``df`` stays sorted as it was."""
    return join_dimension(df, F.broadcast(candidates), [], df.columns[:1], salts=2, how="inner")


def expand_grid(df: DataFrame, values: Iterable[int], column: str) -> DataFrame:
    """One row per input row and candidate value, the value in ``column``."""
    # A broadcast table gives the rows of one key last first.
    candidates = df.sparkSession.range(1).select(F.explode(F.reverse(grid_array(values))).alias(column))
    return expand_rows(df.drop(column), candidates)


def expand_column_grid(df: DataFrame, grid: Column, column: str) -> DataFrame:
    """Like :func:`expand_grid` with a per-row array column (e.g. a refined range)."""
    return df.withColumn(column, F.explode(grid))
