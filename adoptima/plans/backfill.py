"""Best pressure for every past SKU-day, not only each SKU's latest day.

Every history row is crossed with the candidates; the rows stay clustered by
(seller, SKU) from the history windows, so the expansion and the per-day pick
add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams
from adoptima.plans import forecast


def backfill_best(
    history: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = DEFAULT_PRESSURE_GRID,
) -> DataFrame:
    """The best_pressure rule applied to every history row (with its daily columns)."""
    scenarios = forecast.expand_scenarios(history, grid)
    profits = forecast.add_profit(forecast.add_forecasts(scenarios, params), params)
    return forecast.best_pressure(profits)
