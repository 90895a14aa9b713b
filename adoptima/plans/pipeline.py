"""The whole recommendation job as one lazy plan, stage by stage.

``build_stages`` returns every stage as a DataFrame over the given sources,
so a caller can return, save, count or explain any of them; Spark runs only
what an action needs. The full chain reads each source once and shuffles the
sales rows once by (seller, SKU, day) and once by (seller, SKU).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adoptima.params import DEFAULT_PARAMS, DEFAULT_PRESSURE_GRID, ForecastParams
from adoptima.plans import extract, features, forecast
from adoptima.sources.tables import Sources

STAGE_NAMES = (
    "extract_categories", "extract_advertising", "extract_prices", "extract_unit_cost",
    "extract_sales", "feature_mart", "daily_metrics", "history_features",
    "pressure_scenarios", "predict_metrics", "expected_profit", "best_pressure",
)


class Stages(Mapping[str, DataFrame]):
    """The job's stages, each planned the first time it is asked for.

    Asking for one stage plans only it and the stages it reads, so a report
    on the daily metrics never plans the forecast.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]], wrap: Callable[[str, DataFrame], DataFrame]):
        self._builders = builders
        self._wrap = wrap
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._wrap(name, self._builders[name]())
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_stages(
    sources: Sources,
    params: ForecastParams = DEFAULT_PARAMS,
    grid: Iterable[int] = DEFAULT_PRESSURE_GRID,
    models: Mapping[str, Any] | None = None,
    observations: dict[str, Observation] | None = None,
    on_stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Stages:
    """Plan the stages of the job.

    The internal stages keep all the columns later stages read; the public
    projections of each stage are :func:`public_view`. With ``observations``
    each stage counts its rows while the job runs (an ``Observation``, filled
    by the same action, no extra pass). ``on_stage`` may replace a freshly
    planned stage, e.g. by saving and re-reading it.
    """
    grid = list(grid)

    def wrap(name: str, df: DataFrame) -> DataFrame:
        if on_stage is not None:
            df = on_stage(name, df)
        if observations is not None:
            observation = Observation(name)
            df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
            observations[name] = observation
        return df

    s: Stages

    builders: dict[str, Callable[[], DataFrame]] = {
        "extract_categories": lambda: extract.extract_categories(sources.products, sources.categories),
        "extract_advertising": lambda: extract.extract_advertising(sources.ad_stats),
        "extract_prices": lambda: extract.extract_prices(sources.prices, params),
        "extract_unit_cost": lambda: extract.extract_unit_cost(sources.costs),
        "extract_sales": lambda: extract.extract_sales(sources.sales_funnel, sources.sellers, params),
        "feature_mart": lambda: features.feature_mart(
            s["extract_sales"], s["extract_categories"], s["extract_advertising"],
            s["extract_prices"], s["extract_unit_cost"], params, features.product_tasks(sources.sales_funnel),
        ),
        "daily_metrics": lambda: features.daily_metrics(s["feature_mart"]),
        # Internally the history stage keeps the daily columns next to the features.
        "history_features": lambda: features.with_history_features(s["daily_metrics"]),
        "pressure_scenarios": lambda: forecast.pressure_scenarios(s["history_features"], grid),
        "predict_metrics": lambda: forecast.add_forecasts(s["pressure_scenarios"], params, models),
        "expected_profit": lambda: forecast.add_profit(s["predict_metrics"], params),
        "best_pressure": lambda: forecast.best_pressure(s["expected_profit"]),
    }
    s = Stages(builders, wrap)
    return s


SCENARIO_KEYS = ["customer_key", "sku", forecast.PRESSURE]


def resumable_view(name: str, df: DataFrame) -> DataFrame:
    """The columns of a stage that it publishes or that the formulas of later stages read.

    Scenario rows repeat every feature of their product; most of those are of no more use.
    """
    if name not in ("pressure_scenarios", "predict_metrics", "expected_profit"):
        return df
    needed = [*public_view(name, df).columns, "stats_date", "offer_id", "advertising_pressure_today", *forecast.INPUT_COLUMNS]
    return df.select(*dict.fromkeys(needed + [c for c in forecast.FORECAST_COLUMNS if c in df.columns]))


def public_view(name: str, df: DataFrame) -> DataFrame:
    """The columns a stage publishes, in their published order."""
    if name == "history_features":
        return df.select(*features.DAY_KEYS, *features.HISTORY_FEATURE_COLUMNS)
    if name == "pressure_scenarios":
        return df.select(*SCENARIO_KEYS, *forecast.SCENARIO_COLUMNS)
    if name == "predict_metrics":
        return df.select(*SCENARIO_KEYS, "stats_date", *forecast.FORECAST_COLUMNS)
    if name == "expected_profit":
        return df.select(
            *SCENARIO_KEYS, "stats_date", "offer_id", "advertising_pressure_today",
            *forecast.FORECAST_COLUMNS, "expected_profit",
        )
    return df
