"""Pressure scenarios and the forecast of position, impressions, conversion and orders.

Every formula is a function of the candidate pressure column ``p``, so the
same expressions serve exploded scenario rows and any other evaluation point
(today's pressure for the uplift report, the backtest's pressure actually
used). Inputs count as 0 when missing, except the conversion bases, which
average the values present.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptima.functions.numeric import (
    bounded,
    clip,
    nan_to_null,
    numeric_or_zero,
    optional_numeric,
    row_mean_rate,
)
from adoptima.operators.grid import expand_grid
from adoptima.operators.topn import best_row, top1
from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams

PRESSURE = "candidate_pressure"

SCENARIO_COLUMNS = [
    "stats_date", "offer_id", "advertising_pressure_today", "advertising_pressure_yesterday",
    "search_and_catalog_position_yesterday", "impressions_yesterday", "cr1", "cr1_yesterday",
    "cr1_avg5", "cr1_avg15", "cr2", "cr2_yesterday", "cr2_avg5", "cr2_avg15", "product_price",
    "unit_cost_price", "unit_margin", "redemption_prct", "base_fixed_cost_per_unit",
]
FORECAST_COLUMNS = [
    "expected_position", "expected_impressions", "expected_cr1", "expected_cr2", "expected_orders",
]
CR1_BASE = ["cr1_avg15", "cr1_avg5", "cr1_yesterday", "cr1"]
CR2_BASE = ["cr2_avg15", "cr2_avg5", "cr2_yesterday", "cr2"]


def latest_rows(features: DataFrame) -> DataFrame:
    """Each SKU's row on its own latest day; rows with a null SKU are dropped.

    The history comes sorted by SKU, so its latest day is found without sorting
    the wide rows again; only rows of that day are ranked.
    """
    latest = F.max("stats_date").over(Window.partitionBy("customer_key", "sku"))
    newest = (
        features.filter(F.col("sku").isNotNull()).withColumn("__latest", latest)
        .filter(F.col("stats_date").eqNullSafe(F.col("__latest"))).drop("__latest")
    )
    # Prepared here, the formulas' inputs are worked out once per SKU and apart from the code that tries the candidates.
    return top1(prepare_inputs(newest), ["customer_key", "sku"], [F.col("stats_date").asc(), F.col("id").asc_nulls_last()])


def latest_stored_rows(features: DataFrame) -> DataFrame:
    """:func:`latest_rows` of features that are read from storage: a task sends one row per SKU at most."""
    return top1(
        features.filter(F.col("sku").isNotNull()),
        ["customer_key", "sku"],
        [F.col("stats_date").desc_nulls_last(), F.col("id").asc_nulls_last()],
    )


# Per-row inputs of the formulas, normalised once per feature row (before any
# expansion), so that the per-scenario expressions stay small and codegen-able.
IN_POSITION = "__in_position_yesterday"
IN_PRESSURE = "__in_pressure_yesterday"
IN_IMPRESSIONS = "__in_impressions_base"
IN_CR1 = "__in_cr1_base"
IN_CR2 = "__in_cr2_base"
IN_PRICE = "__in_price"
IN_REDEMPTION = "__in_redemption"
IN_COST = "__in_unit_cost_base"
IN_FIXED = "__in_fixed_cost"
IN_CANDIDATE = "__in_candidate"
INPUT_COLUMNS = [
    IN_POSITION, IN_PRESSURE, IN_IMPRESSIONS, IN_CR1, IN_CR2, IN_PRICE, IN_REDEMPTION, IN_COST, IN_FIXED,
]


def prepare_inputs(rows: DataFrame) -> DataFrame:
    """Add the normalised formula inputs (missing counts as 0, rate bases averaged).

    An absent column reads as 0, and a rate base averages the columns present.
    """
    if IN_POSITION in rows.columns:
        return rows
    present = set(rows.columns)

    def num(name: str) -> Column:
        return optional_numeric(present, name)

    def rate_base(names: list[str]) -> Column:
        available = [F.col(c) for c in names if c in present]
        return row_mean_rate(available) if available else F.lit(0.0)

    redemption = num("redemption_prct")
    explicit = num("unit_cost_price")
    return rows.withColumns(
        {
            IN_POSITION: num("search_and_catalog_position_yesterday"),
            IN_PRESSURE: num("advertising_pressure_yesterday"),
            IN_IMPRESSIONS: F.greatest(num("impressions_yesterday"), F.lit(1.0)),
            IN_CR1: rate_base(CR1_BASE),
            IN_CR2: rate_base(CR2_BASE),
            IN_PRICE: num("product_price"),
            IN_REDEMPTION: F.when(redemption == 0, F.lit(1.0)).otherwise(redemption),
            IN_COST: F.when(explicit > 0, explicit).otherwise(num("product_price") - num("unit_margin")),
            IN_FIXED: num("base_fixed_cost_per_unit"),
        }
    )


def expand_scenarios(rows: DataFrame, grid: Iterable[int] = DEFAULT_PRESSURE_GRID) -> DataFrame:
    """One row per input row and candidate pressure (``candidate_pressure`` int)."""
    return expand_grid(prepare_inputs(rows), grid, PRESSURE)


def pressure_scenarios(features: DataFrame, grid: Iterable[int] = DEFAULT_PRESSURE_GRID) -> DataFrame:
    """Each SKU's latest feature row crossed with the candidate pressures."""
    return expand_scenarios(latest_rows(features), grid)


def _p(p: Column) -> Column:
    return numeric_or_zero(p)


# The four formulas take a pressure that is never missing (see _p), so that the code run per scenario
# stays below the size up to which the JVM compiles a method.


def position_formula(p: Column, params: ForecastParams, slope: Column | None = None) -> Column:
    slope = F.lit(params.position_slope) if slope is None else slope
    delta = p - F.col(IN_PRESSURE)
    return F.greatest(F.col(IN_POSITION) - delta * slope, F.lit(1.0))


def impressions_formula(p: Column, position: Column, params: ForecastParams) -> Column:
    growth = F.lit(1.0) + F.greatest(p, F.lit(0.0)) / params.impressions_pressure_divisor
    effect = F.lit(1.0) + F.greatest(
        F.lit(100.0) - numeric_or_zero(position), F.lit(0.0)
    ) / params.impressions_position_divisor
    return F.greatest(F.col(IN_IMPRESSIONS) * growth * effect, F.lit(0.0))


def cr1_formula(p: Column, params: ForecastParams, slope: Column | None = None) -> Column:
    slope = F.lit(params.cr1_slope) if slope is None else slope
    return bounded(F.col(IN_CR1) + p * slope, 0.0, 1.0)


def cr2_formula(p: Column, params: ForecastParams) -> Column:
    return bounded(F.col(IN_CR2) - p * params.cr2_slope, 0.0, 1.0)


def orders_formula(impressions: Column, cr1: Column, cr2: Column) -> Column:
    return F.greatest(
        numeric_or_zero(impressions) * numeric_or_zero(cr1) * numeric_or_zero(cr2), F.lit(0.0)
    )


def add_forecasts(
    scenarios: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
    models: Mapping[str, Any] | None = None,
    pressure: str = PRESSURE,
    position_slope: Column | None = None,
    cr1_slope: Column | None = None,
) -> DataFrame:
    """Add the five ``expected_*`` columns, in order, to scenario rows.

    ``models`` may replace the ``position``, ``impressions``, ``cr1`` and
    ``cr2`` formulas with objects exposing ``predict(pandas_frame)``; they
    run in Python workers on Arrow batches (see :mod:`adoptima.operators.models`)
    and see every column, earlier forecasts included. Rate models are clipped
    to [0, 1]; position and impressions models are taken as returned.
    """
    from adoptima.operators.models import apply_model

    models = dict(models or {})
    p = F.col(IN_CANDIDATE)
    df = prepare_inputs(scenarios).withColumn(IN_CANDIDATE, _p(F.col(pressure)))
    if "position" in models:
        df = apply_model(df, models["position"], "expected_position")
    else:
        df = df.withColumn("expected_position", position_formula(p, params, position_slope))
    if "impressions" in models:
        df = apply_model(df, models["impressions"], "expected_impressions")
    else:
        df = df.withColumn(
            "expected_impressions", impressions_formula(p, F.col("expected_position"), params)
        )
    if "cr1" in models:
        df = apply_model(df, models["cr1"], "expected_cr1")
        df = df.withColumn("expected_cr1", clip(F.col("expected_cr1"), 0.0, 1.0))
    else:
        df = df.withColumn("expected_cr1", cr1_formula(p, params, cr1_slope))
    if "cr2" in models:
        df = apply_model(df, models["cr2"], "expected_cr2")
        df = df.withColumn("expected_cr2", clip(F.col("expected_cr2"), 0.0, 1.0))
    else:
        df = df.withColumn("expected_cr2", cr2_formula(p, params))
    return df.withColumn(
        "expected_orders",
        orders_formula(F.col("expected_impressions"), F.col("expected_cr1"), F.col("expected_cr2")),
    ).drop(IN_CANDIDATE)


def profit_formula(
    p: Column,
    orders: Column,
    params: ForecastParams = DEFAULT_PARAMS,
    redemption: Column | None = None,
    fixed_cost: Column | None = None,
) -> Column:
    """Redeemed revenue minus ad cost on it, minus unit cost on every order.

    ``redemption`` and ``fixed_cost`` may override the row's values per row;
    otherwise the overrides in ``params`` apply, else the row's own values.
    """
    orders = numeric_or_zero(orders)
    if redemption is None:
        redemption = (
            F.lit(float(params.redemption_override))
            if params.redemption_override is not None
            else F.col(IN_REDEMPTION)
        )
    if fixed_cost is None:
        fixed_cost = (
            F.lit(float(params.fixed_cost_override))
            if params.fixed_cost_override is not None
            else F.col(IN_FIXED)
        )
    fixed = fixed_cost
    revenue = orders * F.col(IN_PRICE) * redemption
    ad_cost = revenue * _p(p) / 100
    return nan_to_null(revenue - ad_cost - orders * (F.col(IN_COST) + fixed))


def profit_at(p: Column, params: ForecastParams = DEFAULT_PARAMS) -> Column:
    """Expected profit of a prepared feature row at pressure ``p``, as one expression."""
    return profit_formula(p, orders_at(p, params), params)


def orders_at(p: Column, params: ForecastParams = DEFAULT_PARAMS) -> Column:
    """Expected orders of a prepared feature row at pressure ``p``."""
    p = _p(p)
    impressions = impressions_formula(p, position_formula(p, params), params)
    return orders_formula(impressions, cr1_formula(p, params), cr2_formula(p, params))


def add_profit(
    scenarios: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
    pressure: str = PRESSURE,
    redemption: Column | None = None,
    fixed_cost: Column | None = None,
) -> DataFrame:
    return prepare_inputs(scenarios).withColumn(
        "expected_profit",
        profit_formula(F.col(pressure), F.col("expected_orders"), params, redemption, fixed_cost),
    )


RESULT_COLUMNS = [
    "customer_key", "stats_date", "sku", "offer_id", "current_pressure", "optimal_pressure",
    *FORECAST_COLUMNS, "expected_profit",
]


def pick_best(profits: DataFrame, columns: Iterable[str] | None = None, pressure: str = PRESSURE) -> DataFrame:
    """The best scenario per SKU-day: highest profit (nulls last), then smallest pressure.

    Only ``columns`` are kept, if given, next to the keys.
    """
    order = [F.col("expected_profit"), (-F.col(pressure)).alias("below")]
    return best_row(profits, ["customer_key", "sku", "stats_date"], order, columns)


def best_pressure(profits: DataFrame) -> DataFrame:
    """The winning scenario per SKU, renamed to the result columns."""
    best = pick_best(profits, ["offer_id", "advertising_pressure_today", PRESSURE, *FORECAST_COLUMNS, "expected_profit"])
    return best.select(
        "customer_key", "stats_date", "sku", "offer_id",
        F.col("advertising_pressure_today").cast("double").alias("current_pressure"),
        F.col(PRESSURE).cast("int").alias("optimal_pressure"),
        *FORECAST_COLUMNS, "expected_profit",
    )
