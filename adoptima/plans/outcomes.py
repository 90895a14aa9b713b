"""What became of orders and of earlier recommendations.

* The share of order value that buyers really paid for, from the marketplace's
  notices, in place of a constant share.
* How ad pressure and daily profit moved in the week after a recommendation
  was stored, compared with the week before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.operators.joins import join_dimension
from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams
from adoptima.plans import forecast

PAID = "redeemed"
DECIDED = (PAID, "cancelled", "returned")
#: Days compared on each side of the day on which a recommendation was stored.
WEEK = 7


def _share(paid: Column, total: Column) -> Column:
    """Paid share of an amount, within 0 and 1; null when there is no amount."""
    ratio = paid.cast("double") / total.cast("double")
    return F.when(total != 0, F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))


def with_real_redemption(rows: DataFrame, settlements: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``redemption``: the product's own paid share, else its seller's, else the default."""
    outcome = F.lower(F.trim("outcome"))
    by_product = (
        settlements.filter(outcome.isin(*DECIDED)).groupBy("customer_key", "sku")
        .agg(F.sum(F.when(outcome == PAID, F.col("amount")).otherwise(0)).alias("paid"), F.sum("amount").alias("total"))
    )
    by_seller = by_product.groupBy("customer_key").agg(_share(F.sum("paid"), F.sum("total")).alias("__of_seller"))
    own = by_product.select("customer_key", "sku", _share(F.col("paid"), F.col("total")).alias("__own"))
    joined = join_dimension(rows.join(own, ["customer_key", "sku"], "left"), by_seller, ["customer_key"], ["sku"])
    default = F.lit(float(params.redemption_prct))
    return joined.withColumn("redemption", F.coalesce("__own", "__of_seller", default)).drop("__own", "__of_seller")


def best_with_real_redemption(
    latest: DataFrame, settlements: DataFrame, params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = DEFAULT_PRESSURE_GRID,
) -> DataFrame:
    """The best pressure per product when only the value really paid for counts; a share of 0 stays 0."""
    redeemed = with_real_redemption(latest, settlements, params)
    scenarios = forecast.add_forecasts(forecast.expand_scenarios(redeemed, grid), params)
    profits = forecast.add_profit(scenarios, params, redemption=F.col("redemption"))
    best = forecast.pick_best(profits, [
        "offer_id", "advertising_pressure_today", forecast.PRESSURE, *forecast.FORECAST_COLUMNS, "expected_profit", "redemption",
    ])
    return best.select(
        "customer_key", "stats_date", "sku", "offer_id",
        F.col("advertising_pressure_today").cast("double").alias("current_pressure"),
        F.col(forecast.PRESSURE).cast("int").alias("optimal_pressure"),
        *forecast.FORECAST_COLUMNS, "expected_profit", "redemption",
    )


def daily_results(
    sales: DataFrame, advertising: DataFrame, unit_costs: DataFrame, params: ForecastParams = DEFAULT_PARAMS
) -> DataFrame:
    """Ad pressure and profit of every cleaned sales row: ``sku``, ``stats_date``, ``pressure``, ``profit``.

    The profit is the forecast's, with the units really ordered. A product with
    unit costs under several articles takes the highest.
    """
    costs = unit_costs.groupBy("customer_key", "sku").agg(F.max("unit_cost_price").alias("unit_cost_price"))
    ads = advertising.select("customer_key", "sku", "stats_date", "advertising_pressure_today")
    rows = sales.join(ads, ["customer_key", "sku", "stats_date"], "left").join(costs, ["customer_key", "sku"], "left")
    priced = forecast.prepare_inputs(rows.withColumns({
        "base_fixed_cost_per_unit": F.lit(params.base_fixed_cost_per_unit),
        "pressure": F.coalesce(F.col("advertising_pressure_today").cast("double"), F.lit(0.0)),
    }))
    profit = forecast.profit_formula(F.col("pressure"), F.col("units_ordered"), params)
    return priced.select("sku", "stats_date", "pressure", profit.alias("profit"))


def recommendation_outcomes(stored: DataFrame, results: DataFrame) -> DataFrame:
    """Days, mean pressure and mean profit before and after each stored row, and whether it was followed.

    ``followed`` means that the pressure after equals the advice or lies nearer
    to it than the pressure before.
    """
    keys = ["id", "sku", "stats_date", "optimal_pressure"]
    day = F.floor(F.unix_seconds("created_at") / 86400).cast("int")
    asked = stored.select(*keys, day.alias("day"))
    found = results.select(F.col("sku").alias("sold"), F.unix_date("stats_date").alias("on"), "pressure", "profit")
    near = (F.col("sku") == F.col("sold")) & F.col("on").between(F.col("day") - WEEK, F.col("day") + WEEK)
    before, after = F.col("on") < F.col("day"), F.col("on") > F.col("day")
    sums = asked.join(found, near, "left").groupBy(*keys).agg(
        F.count_if(before).alias("days_before"), F.count_if(after).alias("days_after"),
        *[
            F.avg(F.when(side, F.col(value))).alias(f"{value}_{name}")
            for value in ("pressure", "profit") for name, side in (("before", before), ("after", after))
        ],
    )
    advice = F.col("optimal_pressure").cast("double")
    moved_nearer = F.abs(F.col("pressure_after") - advice) < F.abs(F.col("pressure_before") - advice)
    known = F.col("pressure_before").isNotNull() & F.col("pressure_after").isNotNull()
    return sums.withColumn("followed", F.when(known, (F.col("pressure_after") == advice) | moved_nearer))
