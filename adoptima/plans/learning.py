"""Learning response coefficients from history instead of fixing them.

* Position response per category: least squares through the origin of the
  day-over-day change in position on the change in pressure.
* Cart conversion response per category: ordinary least squares of CR1 on
  today's pressure (``regr_slope`` / ``regr_intercept``).
* Both slopes learned month by month and kept in a table, to be used and tested later.
* An impressions model (Spark ML linear regression on log impressions) that
  plugs into the forecast as a row-wise model.

All fits are grouped aggregates, so they scale with the history and never
gather rows in one place. The fitted tables have one row per category,
bounded by the fixed-size category tree, which is why joining them back to
per-product rows may be broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptima.functions.numeric import numeric_or_zero
from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams
from adoptima.plans import forecast
from adoptima.session import fresh_path
from adoptima.sources.sinks import stage_table, write_table

CATEGORY_NAMES = ["category_1_name", "category_2_name", "type_name"]


def position_pairs(history: DataFrame) -> DataFrame:
    """History rows whose SKU also has a row, with a position, on the previous calendar day."""
    day = F.unix_date("stats_date")
    previous = Window.partitionBy("customer_key", "sku").orderBy(day).rangeBetween(-1, -1)
    with_prev = history.withColumns(
        {
            "__prev_rows": F.count(F.lit(1)).over(previous),
            "__prev_position": F.max("search_and_catalog_position").over(previous),
        }
    )
    return with_prev.filter(
        (F.col("__prev_rows") > 0)
        & F.col("search_and_catalog_position").isNotNull()
        & F.col("__prev_position").isNotNull()
    ).withColumns(
        {
            "dx": F.col("advertising_pressure_today") - F.col("advertising_pressure_yesterday"),
            "dy": F.col("search_and_catalog_position") - F.col("__prev_position"),
        }
    )


def _position_slopes(pairs: DataFrame, by: list[str]) -> DataFrame:
    grouped = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("dx") * F.col("dy")).alias("__sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("__sxx"),
    )
    slope = F.when(F.col("__sxx") != 0, -F.col("__sxy") / F.col("__sxx"))
    return grouped.select(*by, "pairs", slope.alias("slope"))


def _conversion_lines(history: DataFrame, by: list[str]) -> DataFrame:
    rows = history.filter(F.col("cr1").isNotNull()).withColumn(
        "__x", F.col("advertising_pressure_today").cast("double")
    )
    grouped = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.var_pop("__x").alias("__var"),
        F.regr_slope("cr1", "__x").alias("__slope"),
        F.regr_intercept("cr1", "__x").alias("__intercept"),
    )
    has_spread = F.col("__var") > 0
    return grouped.select(
        *by, "rows",
        F.when(has_spread, F.col("__slope")).alias("slope"),
        F.when(has_spread, F.col("__intercept")).alias("intercept"),
    )


def fit_position_response(history: DataFrame) -> DataFrame:
    """Per category: pairs and slope = -sum(dx dy) / sum(dx^2) (null when sum(dx^2) = 0)."""
    return _position_slopes(position_pairs(history), CATEGORY_NAMES)


def fit_conversion_response(history: DataFrame) -> DataFrame:
    """Per category: rows and the least-squares line of CR1 on today's pressure."""
    return _conversion_lines(history, CATEGORY_NAMES)


# ---------------------------------------------------------------------------
# Coefficients kept in a table
# ---------------------------------------------------------------------------

MODEL_KEY = ["model_date", *CATEGORY_NAMES]


def fit_by_date(history: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Both slopes per category for each of ``dates``, learned only from the rows before it, in one pass."""
    every = F.array(*[F.lit(date) for date in dates])

    def before(rows: DataFrame) -> DataFrame:
        return rows.withColumn("model_date", F.explode(F.filter(every, lambda date: date > F.col("stats_date"))))

    position = _position_slopes(before(position_pairs(history)), MODEL_KEY).withColumnRenamed("slope", "position_slope")
    conversion = _conversion_lines(before(history), MODEL_KEY).withColumnRenamed("slope", "cr1_slope")
    both = position.unionByName(conversion, allowMissingColumns=True)
    return both.groupBy(*MODEL_KEY).agg(F.max("position_slope").alias("position_slope"), F.max("cr1_slope").alias("cr1_slope"))


def store_models(history: DataFrame, table: str, dates: Iterable[dt.date]) -> None:
    """Learn and keep the coefficients of ``dates`` in ``table``; a set that is there stays as it is."""
    spark = history.sparkSession
    known = set(stored_dates(spark, table)) if spark.catalog.tableExists(table) else None
    missing = [date for date in dates if date not in (known or ())]
    if missing:
        write_table(fit_by_date(history, missing), table, "append", None if known is not None else fresh_path(spark, "models", table))


def stored_dates(spark: SparkSession, table: str) -> list[dt.date]:
    return [row[0] for row in spark.table(table).select("model_date").distinct().collect()]


def model_backtest(
    history: DataFrame, models: DataFrame, dates: Iterable[dt.date], params: ForecastParams = DEFAULT_PARAMS
) -> DataFrame:
    """Errors of the fixed and the stored coefficients on every row from the first of ``dates`` on.

    A row is forecast with the newest set not dated after it. A category that
    the set lacks, or a null slope, takes the fixed value.
    """
    dates = sorted(dates)
    newest = F.array_max(F.filter(F.array(*[F.lit(date) for date in dates]), lambda date: date <= F.col("stats_date")))
    pressure = F.col("advertising_pressure_today").cast("double")
    rows = history.filter(F.col("stats_date") >= dates[0]).withColumns({"model_date": newest, forecast.PRESSURE: pressure})
    slopes = {"position_slope": params.position_slope, "cr1_slope": params.cr1_slope}
    matched = forecast.prepare_inputs(_match(rows, models, {name: name for name in slopes}, MODEL_KEY))
    learned = {name: F.coalesce(F.col(name), F.lit(fixed)) for name, fixed in slopes.items()}
    p = numeric_or_zero(F.col(forecast.PRESSURE))
    position, cr1 = F.col("search_and_catalog_position"), F.col("cr1")
    return matched.groupBy(*MODEL_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(forecast.position_formula(p, params) - position)).alias("position_error_fixed"),
        F.avg(F.abs(forecast.position_formula(p, params, learned["position_slope"]) - position)).alias("position_error_learned"),
        F.avg(F.abs(forecast.cr1_formula(p, params) - cr1)).alias("cr1_error_fixed"),
        F.avg(F.abs(forecast.cr1_formula(p, params, learned["cr1_slope"]) - cr1)).alias("cr1_error_learned"),
    )


def _match(rows: DataFrame, fitted: DataFrame, values: dict[str, str], on: list[str]) -> DataFrame:
    """Add fitted ``values`` (column to new name) to rows with the same ``on``, nulls equalling nulls."""
    fit = fitted.select(*[F.col(c).alias(f"__fit_{c}") for c in on], *[F.col(c).alias(name) for c, name in values.items()])
    condition = F.lit(True)
    for c in on:
        condition &= rows[c].eqNullSafe(fit[f"__fit_{c}"])
    joined = rows.join(F.broadcast(fit), condition, "left")
    return joined.drop(*[f"__fit_{c}" for c in on])


def learned_best(
    latest: DataFrame,
    position_fit: DataFrame,
    conversion_fit: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = DEFAULT_PRESSURE_GRID,
) -> DataFrame:
    """best_pressure with each category's fitted slopes (fixed values where a fit is null)."""
    rows = _match(latest, position_fit, {"slope": "__position_slope"}, CATEGORY_NAMES)
    rows = _match(rows, conversion_fit, {"slope": "__cr1_slope"}, CATEGORY_NAMES)
    scenarios = forecast.expand_scenarios(rows, grid)
    position_slope = F.coalesce(F.col("__position_slope"), F.lit(params.position_slope))
    cr1_slope = F.coalesce(F.col("__cr1_slope"), F.lit(params.cr1_slope))
    predicted = forecast.add_forecasts(
        scenarios, params, position_slope=position_slope, cr1_slope=cr1_slope
    )
    return forecast.best_pressure(forecast.add_profit(predicted, params))


# ---------------------------------------------------------------------------
# Impressions model
# ---------------------------------------------------------------------------

IMPRESSION_LAGS = [
    "impressions_yesterday", "impressions_m2", "impressions_m9", "impressions_m10",
    "impressions_m11", "impressions_m12", "impressions_m13", "impressions_m14",
]
IMPRESSION_FEATURES = [f"log_{c}" for c in IMPRESSION_LAGS] + [
    "advertising_pressure_today", "pressure_change", "search_and_catalog_position_yesterday",
]


def impression_training_rows(history: DataFrame) -> DataFrame:
    """One row per history row with impressions: log target, log lags, pressure and position."""
    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    return history.filter(F.col("search_and_catalog_impressions").isNotNull()).select(
        "customer_key", "sku", "stats_date",
        F.log1p(F.greatest(F.col("search_and_catalog_impressions"), F.lit(0.0))).alias("label"),
        *[F.log1p(F.greatest(zero(c), F.lit(0.0))).alias(f"log_{c}") for c in IMPRESSION_LAGS],
        zero("advertising_pressure_today").alias("advertising_pressure_today"),
        (zero("advertising_pressure_today") - zero("advertising_pressure_yesterday")).alias("pressure_change"),
        zero("search_and_catalog_position_yesterday").alias("search_and_catalog_position_yesterday"),
    )


def holdout_split(rows: DataFrame, test_share_percent: int = 20) -> Column:
    """A deterministic split by product, so a product's days never straddle train and test."""
    return (F.abs(F.xxhash64("customer_key", "sku")) % 100) < test_share_percent


class ImpressionsModel:
    """Row-wise impressions model: exp of a linear function of log history and pressure.

    Used through the forecast's model hook, it reads ``candidate_pressure`` as
    the pressure of the scenario. A history column that the frame lacks is an
    error: read as 0, it would give far too low a forecast.
    """

    def __init__(self, intercept: float, coefficients: dict[str, float]):
        self.intercept = float(intercept)
        self.coefficients = {k: float(v) for k, v in coefficients.items()}

    def _features(self, frame: pd.DataFrame) -> dict[str, np.ndarray]:
        def num(name):
            return pd.to_numeric(frame[name], errors="coerce").fillna(0).to_numpy("float64")

        pressure = num("candidate_pressure") if "candidate_pressure" in frame.columns else num(
            "advertising_pressure_today"
        )
        features = {f"log_{c}": np.log1p(np.maximum(num(c), 0.0)) for c in IMPRESSION_LAGS}
        return {
            **features,
            "advertising_pressure_today": pressure,
            "pressure_change": pressure - num("advertising_pressure_yesterday"),
            "search_and_catalog_position_yesterday": num("search_and_catalog_position_yesterday"),
        }

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        features = self._features(frame)
        linear = np.full(len(frame), self.intercept)
        for name, coefficient in self.coefficients.items():
            linear = linear + coefficient * features[name]
        return np.maximum(np.expm1(linear), 0.0)


def fit_impressions(history: DataFrame, test_share_percent: int = 20, reg_param: float = 0.0):
    """Fit the impressions model on a product-level split; return (model, report DataFrame).

    The report holds the coefficients and, for the training and the held-out
    products, the row count and the mean absolute error in impressions next
    to that of the naive "same as yesterday" forecast.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = stage_table(
        impression_training_rows(history).withColumn("__test", holdout_split(history, test_share_percent)),
        fresh_path(history.sparkSession, "staging", "impressions"),
    )
    assembled = VectorAssembler(inputCols=IMPRESSION_FEATURES, outputCol="features").transform(rows)
    train = assembled.filter(~F.col("__test"))
    fitted = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param).fit(train)
    coefficients = dict(zip(IMPRESSION_FEATURES, [float(c) for c in fitted.coefficients]))
    model = ImpressionsModel(fitted.intercept, coefficients)

    linear = F.lit(float(fitted.intercept))
    for name, coefficient in coefficients.items():
        linear = linear + F.lit(coefficient) * F.col(name)
    predicted = F.greatest(F.expm1(linear), F.lit(0.0))
    actual = F.expm1(F.col("label"))
    naive = F.expm1(F.col("log_impressions_yesterday"))
    scored = rows.select(
        F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.abs(predicted - actual).alias("__err"),
        F.abs(naive - actual).alias("__naive"),
    )
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("__err").alias("mae_impressions"),
        F.avg("__naive").alias("mae_naive"),
    )
    spark = history.sparkSession
    coefficient_rows = spark.createDataFrame(
        [("intercept", float(fitted.intercept))] + [(k, v) for k, v in coefficients.items()],
        "term string, coefficient double",
    )
    report = _report(metrics, coefficient_rows)
    return model, report


def _report(metrics: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Metrics per split followed by one row per coefficient, in one frame."""
    m = metrics.select(
        F.lit("metrics").alias("kind"), F.col("split").alias("name"),
        F.col("rows").cast("double").alias("rows"), "mae_impressions", "mae_naive",
        F.lit(None).cast("double").alias("coefficient"),
    )
    c = coefficients.select(
        F.lit("coefficient").alias("kind"), F.col("term").alias("name"),
        F.lit(None).cast("double").alias("rows"), F.lit(None).cast("double").alias("mae_impressions"),
        F.lit(None).cast("double").alias("mae_naive"), "coefficient",
    )
    return m.unionByName(c)
