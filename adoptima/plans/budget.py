"""Spreading a seller's limited advertising budget over its products.

At a required return of ``r`` profit per unit spent, every product takes the
candidate with the highest ``profit - r * spend``. Raising ``r`` from 0, a
product steps down a short list of candidates, its frontier. So a seller's
smallest ``r`` within the budget is one of the steps of its products, found by
adding up the changes in spend in the order of their ``r``. That running sum is
taken over ranges of (seller, r), so a seller with a third of all products is
spread over many tasks. Spend is added up in decimals, so the order of the
additions can't move a seller across its budget.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptima.operators.grid import grid_array
from adoptima.operators.joins import join_dimension
from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams
from adoptima.plans import forecast
from adoptima.session import fresh_path
from adoptima.sources.sinks import stage_table

SHARE = 0.5
_MONEY = "decimal(28,10)"
#: Of sums, such that adding two of them keeps all ten places.
_SUM = "decimal(37,10)"


def _candidates(grid: Iterable[int], params: ForecastParams) -> Column:
    """Profit, spend and pressure of every candidate of a prepared feature row."""
    ordered = F.transform(grid_array(grid), lambda p: F.struct(p.alias("pressure"), forecast.orders_at(p, params).alias("orders")))

    def priced(c: Column) -> Column:
        pressure, orders = c["pressure"], c["orders"]
        spend = orders * F.col(forecast.IN_PRICE) * F.col(forecast.IN_REDEMPTION) * pressure / 100
        return F.struct(forecast.profit_formula(pressure, orders, params).alias("profit"), spend.alias("spend"), pressure)

    return F.filter(F.transform(ordered, priced), lambda c: c["profit"].isNotNull())


def _step(candidate: Column) -> Column:
    """The candidate, with the returns from which on and up to which it is taken (empty if it never is)."""
    def gain(low: Column, high: Column) -> Column:
        return (high["profit"] - low["profit"]) / (high["spend"] - low["spend"])

    def first(state: Column, other: Column) -> Column:
        return F.greatest(state, F.when(other["spend"] > candidate["spend"], gain(candidate, other)))

    def last(state: Column, other: Column) -> Column:
        return F.least(state, F.when(other["spend"] < candidate["spend"], gain(other, candidate)))

    return F.struct(
        F.aggregate("__useful", F.lit(0.0), first).alias("since"), F.aggregate("__useful", F.lit(float("inf")), last).alias("until"),
        candidate["spend"].alias("spend"), candidate["profit"].alias("profit"), candidate["pressure"].alias("pressure"),
    )


def frontiers(
    latest: DataFrame, params: ForecastParams = DEFAULT_PARAMS, grid: Iterable[int] = DEFAULT_PRESSURE_GRID
) -> DataFrame:
    """Per product the candidates taken as the required return rises (``steps``), and the spend of its best one."""
    rows = forecast.prepare_inputs(latest).withColumn("__all", _candidates(grid, params))
    best = F.array_max(F.transform("__all", lambda c: F.struct(c["profit"], (-c["pressure"]).alias("below"), c["spend"].alias("spend"))))
    free = F.array_max(F.transform("__all", lambda c: F.struct(c["profit"], (-c["spend"]).alias("saved"))))
    # Of candidates with one spend, only the most profitable one is ever taken; none spends more than the best.
    by_spend = F.array_sort(F.transform("__all", lambda c: F.struct(c["spend"].alias("spend"), (-c["profit"]).alias("lost"), c["pressure"].alias("pressure"))))
    kept = rows.withColumns({"__best": best["spend"], "__most": -free["saved"], "__sorted": by_spend})
    useful = F.filter("__sorted", lambda c, i: (c["spend"] <= F.col("__most")) & ((i == 0) | (F.get("__sorted", i - 1)["spend"] < c["spend"])))
    useful = F.transform(useful, lambda c: F.struct((-c["lost"]).alias("profit"), c["spend"], c["pressure"]))
    steps = F.filter(F.transform("__useful", _step), lambda s: s["since"] < s["until"])
    return kept.withColumn("__useful", useful).select(
        "customer_key", "sku", "stats_date", F.array_sort(steps).alias("steps"), F.col("__best").cast(_MONEY).alias("best_spend")
    )


def _spend_by_return(products: DataFrame) -> DataFrame:
    """Per seller and step, the summed spend of all its products at that required return."""
    def change(step: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("steps", i - 1)["spend"].cast(_MONEY)).otherwise(F.lit(0).cast(_MONEY))
        return F.struct(step["since"].alias("since"), (step["spend"].cast(_MONEY) - before).cast(_MONEY).alias("change"))

    changes = products.select("customer_key", F.explode(F.transform("steps", change)).alias("c")).select("customer_key", "c.*")
    ranges = changes.repartitionByRange("customer_key", "since").withColumn("part", F.spark_partition_id())
    ranges = stage_table(ranges, fresh_path(products.sparkSession, "staging", "returns"))
    # One row per seller and range: what the ranges before add up to.
    earlier = Window.partitionBy("customer_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("customer_key", "part").agg(F.sum("change").cast(_SUM).alias("total")).select(
        "customer_key", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(_SUM).alias("before")
    )
    within = Window.partitionBy("customer_key", "part").orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.withColumn("within", F.sum("change").over(within).cast(_SUM))
    same = running["customer_key"].eqNullSafe(totals["customer_key"]) & (running["part"] == totals["part"])
    return running.join(totals, same).select(running["customer_key"], "since", (F.col("before") + F.col("within")).alias("spend"))


def allocate_budget(
    latest: DataFrame, share: float = SHARE, params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = DEFAULT_PRESSURE_GRID,
) -> DataFrame:
    """One row per product: the pressure it gets when its seller spends ``share`` of what the best pressures cost.

    ``required_return`` is the seller's smallest profit per unit spent at which
    its products together stay within the budget. A seller whose cheapest
    candidates already exceed it gets those, with a null ``required_return``.
    """
    spark = latest.sparkSession
    products = stage_table(frontiers(latest, params, grid), fresh_path(spark, "staging", "frontiers"))
    budgets = products.groupBy("customer_key").agg((F.sum("best_spend").cast("double") * share).alias("budget"))
    spend = join_dimension(_spend_by_return(products), budgets, ["customer_key"], ["since"])
    affordable = spend.filter(F.col("spend").cast("double") <= F.col("budget"))
    returns = affordable.groupBy("customer_key").agg(F.min("since").alias("required_return"))
    placed = join_dimension(products, returns, ["customer_key"], ["sku"])
    reached = F.filter("steps", lambda s: s["since"] <= F.coalesce("required_return", F.lit(float("inf"))))
    taken = F.get(reached, F.size(reached) - 1)
    return placed.select(
        "customer_key", "sku", "stats_date", taken["pressure"].cast("int").alias("optimal_pressure"),
        taken["profit"].alias("expected_profit"), taken["spend"].alias("expected_spend"), "required_return",
    )
