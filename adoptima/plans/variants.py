"""Variants of the pressure decision built from the same forecast expressions.

* a custom candidate list instead of 0..100;
* a coarse-to-fine search (step 10, then every integer near the winner);
* named parameter sets compared side by side;
* a price chosen together with the pressure;
* the profit gain of moving today's pressure to the recommended one;
* a backtest of each day's forecast at the pressure actually used;
* supplied models replacing formulas.

All start from the latest feature row per SKU (or every row, for the
backtest) and keep the (seller, SKU) clustering of the history stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.operators.grid import expand_column_grid, expand_rows
from adoptima.operators.joins import join_dimension
from adoptima.params import DEFAULT_PARAMS, SENSITIVITY_SCENARIOS, ForecastParams
from adoptima.plans import forecast

P = forecast.PRESSURE


def best_over_grid(
    latest: DataFrame,
    grid: Iterable[int],
    params: ForecastParams = DEFAULT_PARAMS,
    models: Mapping[str, Any] | None = None,
) -> DataFrame:
    """best_pressure over an arbitrary candidate list."""
    scenarios = forecast.expand_scenarios(latest, grid)
    profits = forecast.add_profit(forecast.add_forecasts(scenarios, params, models), params)
    return forecast.best_pressure(profits)


def refine_best(latest: DataFrame, params: ForecastParams = DEFAULT_PARAMS, step: int = 10,
                lower: int = 0, upper: int = 100) -> DataFrame:
    """Coarse grid ``lower..upper`` by ``step``, then every integer within ``step - 1`` of its winner.

    The coarse winner row still carries its product's feature columns, so the
    fine candidates are exploded from it directly: no join back to the
    feature rows and no shuffle beyond the per-product picks.
    """
    coarse_grid = list(range(lower, upper + 1, step))
    coarse = forecast.pick_best(
        forecast.add_profit(
            forecast.add_forecasts(forecast.expand_scenarios(latest, coarse_grid), params), params
        ),
        ["offer_id", "advertising_pressure_today", P, *forecast.INPUT_COLUMNS],
    )
    winner = F.col(P)
    fine = F.sequence(
        F.greatest(F.lit(lower), winner - (step - 1)),
        F.least(F.lit(upper), winner + (step - 1)),
    )
    base = coarse.withColumn("__fine", fine).drop(P)
    scenarios = expand_column_grid(base, F.col("__fine"), P).drop("__fine")
    profits = forecast.add_profit(forecast.add_forecasts(scenarios, params), params)
    return forecast.best_pressure(profits)


def sensitivity(latest: DataFrame, scenarios: Mapping[str, ForecastParams] = SENSITIVITY_SCENARIOS,
                grid: Iterable[int] = range(101)) -> DataFrame:
    """Best pressure and profit per SKU under each named parameter set, in one pass.

    Each latest row is expanded over the parameter sets, then over the
    candidates. One aggregate per SKU keeps the best pick of every set, so the
    whole report reuses the rows' (seller, SKU) clustering and order.
    """
    def value(v: float | None) -> Column:
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    sets = F.array(*[
        F.struct(
            F.lit(name).alias("scenario"),
            value(p.position_slope).alias("position_slope"),
            value(p.cr1_slope).alias("cr1_slope"),
            value(p.fixed_cost_override).alias("fixed_cost"),
            value(p.redemption_override).alias("redemption"),
        )
        for name, p in scenarios.items()
    ])
    base = next(iter(scenarios.values()))
    rows = expand_rows(forecast.prepare_inputs(latest), latest.sparkSession.range(1).select(F.explode(sets).alias("__set")))
    expanded = forecast.expand_scenarios(rows, list(grid))
    predicted = forecast.add_forecasts(
        expanded, base,
        position_slope=F.col("__set.position_slope"), cr1_slope=F.col("__set.cr1_slope"),
    )
    profits = forecast.add_profit(
        predicted, base,
        redemption=F.coalesce(F.col("__set.redemption"), F.col(forecast.IN_REDEMPTION)),
        fixed_cost=F.coalesce(F.col("__set.fixed_cost"), F.col(forecast.IN_FIXED)),
    )
    choice = F.struct("expected_profit", (-F.col(P)).alias("below"))
    picks = [
        F.struct(F.lit(name).alias("scenario"), F.max(F.when(F.col("__set.scenario") == name, choice)).alias("best"))
        for name in scenarios
    ]
    best = profits.groupBy("customer_key", "sku", "stats_date").agg(F.array(*picks).alias("picks"))
    return best.select("customer_key", "sku", "stats_date", F.explode("picks").alias("pick")).select(
        "customer_key", "sku", "stats_date", "pick.scenario",
        (-F.col("pick.best.below")).cast("int").alias("optimal_pressure"), "pick.best.expected_profit",
    )


def profit_uplift(latest: DataFrame, params: ForecastParams = DEFAULT_PARAMS,
                  grid: Iterable[int] = range(101)) -> DataFrame:
    """Gain of the recommended pressure over today's, per SKU.

    The winning scenario row still holds its product's prepared inputs, so
    the profit at today's pressure is one more expression on that row (no
    second pass and no join).
    """
    scenarios = forecast.expand_scenarios(latest, list(grid))
    best = forecast.pick_best(
        forecast.add_profit(forecast.add_forecasts(scenarios, params), params),
        ["advertising_pressure_today", P, "expected_profit", *forecast.INPUT_COLUMNS],
    )
    today = F.col("advertising_pressure_today").cast("double")
    with_current = best.withColumn("profit_at_current", forecast.profit_at(today, params))
    return with_current.select(
        "customer_key", "sku", "stats_date",
        F.col("advertising_pressure_today").cast("double").alias("current_pressure"),
        F.col(P).cast("int").alias("optimal_pressure"),
        "profit_at_current", F.col("expected_profit").alias("optimal_profit"),
        (F.col("expected_profit") - F.col("profit_at_current")).alias("uplift"),
    )


PRICE_CHANGES = tuple(range(-40, 41, 5))


def best_price_and_pressure(
    latest: DataFrame, changes: Iterable[int] = PRICE_CHANGES, params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = range(101),
) -> DataFrame:
    """The most profitable price change (in percent) and pressure per SKU, chosen together.

    A price of ``f`` times today's turns ``f ** elasticity`` times as many
    impressions into orders, at most all of them. A product without an
    elasticity keeps its price. Equal profits go to the smallest change, then
    the lower price, then the lower pressure. One aggregate per SKU compares all
    combinations. They come in the order of the products, so a task keeps one row
    of them at a time and never sorts them.
    """
    elasticity = F.col("price_elasticity_conversion_views_to_order")
    pairs = [(True, 0), *((False, change) for change in changes)]
    allowed = latest.sparkSession.createDataFrame(pairs, "keeps_price boolean, change int")
    forecasts = forecast.add_forecasts(forecast.expand_scenarios(latest, grid), params)
    tried = join_dimension(
        forecasts.withColumn("keeps_price", elasticity.isNull()), F.broadcast(allowed), ["keeps_price"], ["sku"], salts=2, how="inner"
    )
    factor = F.lit(1.0) + F.col("change") / 100
    orders = F.least("expected_impressions", F.col("expected_orders") * F.coalesce(F.pow(factor, elasticity), F.lit(1.0)))
    revenue = F.col("orders") * F.col(forecast.IN_PRICE) * factor * F.col(forecast.IN_REDEMPTION)
    costs = F.col("orders") * (F.col(forecast.IN_COST) + F.col(forecast.IN_FIXED))
    priced = tried.withColumn("orders", orders).withColumn("profit", revenue - revenue * F.col(P) / 100 - costs)
    choice = F.struct(
        "profit", (-F.abs("change")).alias("near"), (-F.col("change")).alias("lower"), (-F.col(P)).alias("below"), "orders",
        F.struct("offer_id", "product_price").alias("row"),
    )
    best = priced.groupBy("customer_key", "sku", "stats_date").agg(
        F.max(choice).alias("best"), F.max(F.when(F.col("change") == 0, F.col("profit"))).alias("profit_at_current_price")
    )
    change, price = -F.col("best.lower"), F.col("best.row.product_price")
    return best.select(
        "customer_key", "sku", "stats_date", "best.row.offer_id", price.alias("current_price"),
        (price * (F.lit(1.0) + change / 100)).alias("optimal_price"), change.cast("int").alias("price_change"),
        (-F.col("best.below")).cast("int").alias("optimal_pressure"), F.col("best.orders").alias("expected_orders"),
        F.col("best.profit").alias("expected_profit"), "profit_at_current_price",
    )


def backtest(history: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Each day's forecast at the pressure actually used, next to what was observed."""
    evaluated = forecast.add_forecasts(
        history.withColumn(P, F.col("advertising_pressure_today").cast("double")), params
    )
    return evaluated.select(
        "customer_key", "sku", "stats_date",
        F.col(P).alias("pressure"),
        "expected_position", F.col("search_and_catalog_position").alias("actual_position"),
        "expected_impressions", F.col("search_and_catalog_impressions").alias("actual_impressions"),
        "expected_cr1", F.col("cr1").alias("actual_cr1"),
        "expected_cr2", F.col("cr2").alias("actual_cr2"),
        "expected_orders", F.col("units_ordered").alias("actual_orders"),
    )
