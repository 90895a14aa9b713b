"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job returns a lazy DataFrame over the whole source tables (jobs that
write also perform their write before returning). These are the entry points
a scheduler or a notebook calls; the building blocks live in
:mod:`adoptima.plans`, :mod:`adoptima.operators` and :mod:`adoptima.sources`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.operators.topn import top1
from adoptima.params import DEFAULT_PARAMS
from adoptima.plans import (
    audit,
    backfill,
    budget,
    extract,
    features,
    forecast,
    learning,
    outcomes,
    pipeline,
    quality,
    reports,
    runs,
    storage,
    variants,
)
from adoptima.session import fresh_path, workspace_dir
from adoptima.sources import sinks, tables, versions
from adoptima.sources.sinks import (
    read_csv_checkpoint,
    run_folder_name,
    stage_table,
    write_csv_checkpoint,
)
from adoptima.sources.tables import load_sources, read_table
from adoptima.streaming import jobs as streaming
from adoptima.streaming import refresh
from adoptima.streaming.jobs import StreamPaths

HOT_SELLER = "SL4410327"


def _stage(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return pipeline.public_view(name, stages[name])


def extract_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed product with its category names."""
    s = load_sources(spark, source_dir)
    return extract.extract_categories(s.products, s.categories)


def extract_advertising(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid ad load per SKU-day with spend ratio and integer pressure."""
    return extract.extract_advertising(load_sources(spark, source_dir).ad_stats)


def extract_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """First recorded price per product."""
    return extract.extract_prices(load_sources(spark, source_dir).prices, DEFAULT_PARAMS)


def extract_unit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """First recorded unit cost per seller article."""
    return extract.extract_unit_cost(load_sources(spark, source_dir).costs)


def extract_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned funnel row per SKU-day."""
    s = load_sources(spark, source_dir)
    return extract.extract_sales(s.sales_funnel, s.sellers, DEFAULT_PARAMS)


def feature_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales joined with product, price, cost and ad rows."""
    return _stage(spark, source_dir, "feature_mart")


def daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One metrics row per SKU-day."""
    return _stage(spark, source_dir, "daily_metrics")


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """28 calendar lags and 6 trailing means per SKU-day."""
    return _stage(spark, source_dir, "history_features")


def pressure_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's latest row crossed with pressures 0..100."""
    return _stage(spark, source_dir, "pressure_scenarios")


def predict_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts for every pressure scenario."""
    return _stage(spark, source_dir, "predict_metrics")


def expected_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected profit of every pressure scenario."""
    return _stage(spark, source_dir, "expected_profit")


def best_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most profitable pressure per SKU."""
    return _stage(spark, source_dir, "best_pressure")


def calendar_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units ordered 7 calendar days earlier per SKU, else the day's own value."""
    from adoptima.operators.calendar import calendar_lag as lag

    daily = _stage(spark, source_dir, "daily_metrics")
    return lag(daily, features.SERIES_KEYS, "stats_date", "units_ordered", 7).select(
        *features.DAY_KEYS, "units_ordered", "units_ordered_lag7"
    )


def trailing_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean units ordered over the previous 7 calendar days per SKU."""
    from adoptima.operators.calendar import trailing_mean as mean

    daily = _stage(spark, source_dir, "daily_metrics")
    return mean(daily, features.SERIES_KEYS, "stats_date", "units_ordered", 7).select(
        *features.DAY_KEYS, "units_ordered", "units_ordered_avg7"
    )


# ---------------------------------------------------------------------------
# Whole runs, storage and table I/O
# ---------------------------------------------------------------------------

AS_OF_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0)
MANUAL_RUN_ID = "manual run @ 2026-07-02 10:00"


def _source_tag(source_dir: str) -> str:
    """A short stable tag of a source folder, to keep per-dataset run folders apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def _result_columns(df: DataFrame) -> DataFrame:
    return df.select(*forecast.RESULT_COLUMNS)


def optimal_pressure(
    spark: SparkSession, source_dir: str, seller: str = HOT_SELLER, result_table: str | None = None
) -> DataFrame:
    """Whole job for one seller, upserted into ``result_table`` (see :func:`runs.result_table`).

    The rows that each stage produced are logged.
    """
    sources = load_sources(spark, source_dir).for_seller(seller)
    table = runs.result_table(spark, source_dir, result_table)
    result = runs.run_recommendations(spark, sources, table)
    return _result_columns(result.best)


def optimal_pressure_all_sellers(
    spark: SparkSession, source_dir: str, result_table: str | None = None
) -> DataFrame:
    """Whole job for every seller in one run, upserted into ``result_table``; stage counts are logged."""
    table = runs.result_table(spark, source_dir, result_table)
    result = runs.run_recommendations(spark, load_sources(spark, source_dir), table)
    return _result_columns(result.best)


def optimal_pressure_as_of(spark: SparkSession, source_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """Recommendations as a run at ``cutoff`` would have computed them (nothing written)."""
    sources = load_sources(spark, source_dir).as_of(cutoff)
    stages = pipeline.build_stages(sources)
    return _result_columns(stages["best_pressure"])


def optimal_pressure_as_of_seller(
    spark: SparkSession, source_dir: str, seller: str = HOT_SELLER, cutoff: dt.datetime = AS_OF_CUTOFF
) -> DataFrame:
    """One seller's recommendations as a run at ``cutoff`` would have computed them (nothing written)."""
    sources = load_sources(spark, source_dir).for_seller(seller).as_of(cutoff)
    return _result_columns(pipeline.build_stages(sources)["best_pressure"])


REPLAYED_RUNS = tuple(dt.datetime(2026, month, 1) for month in range(2, 8))


def replay_runs(
    spark: SparkSession, source_dir: str, result_table: str | None = None,
    run_times: tuple[dt.datetime, ...] = REPLAYED_RUNS,
) -> DataFrame:
    """A result table as monthly runs in the past would have filled it, each seeing what was loaded by then."""
    table = result_table or f"replayed_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(table):
        storage.create_result_table(spark, table, fresh_path(spark, "tables", table))
    for run_time in run_times:
        batch = storage.prepare_for_storage(optimal_pressure_as_of(spark, source_dir, run_time))
        storage.upsert(
            spark, table, batch, f"{workspace_dir(spark)}/tables/{table}", run_time.replace(tzinfo=dt.timezone.utc)
        )
    return spark.table(table)


#: How long past states of a result table stay readable, and when the example cleans up.
RETENTION = dt.timedelta(days=60)
CLEANED_AT = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)


def result_table_versions(
    spark: SparkSession, source_dir: str, result_table: str | None = None, keep: dt.timedelta = RETENTION,
    now: dt.datetime = CLEANED_AT,
) -> DataFrame:
    """Every version that monthly runs made of a result table, after removing those replaced long ago."""
    table = result_table or f"versioned_{uuid.uuid4().hex[:12]}"
    replay_runs(spark, source_dir, table)
    versions.remove_expired(spark, table, keep, now)
    return storage.version_report(spark, table)


def concurrent_seller_runs(
    spark: SparkSession, source_dir: str, result_table: str | None = None, seller: str = HOT_SELLER
) -> DataFrame:
    """The result table after one seller's run and a run for all others that overlap in time."""
    table = runs.result_table(spark, source_dir, result_table)
    sources = load_sources(spark, source_dir)
    runs.run_together(spark, [sources.for_seller(seller), sources.without_seller(seller)], table)
    return spark.table(table)


def seller_result_key(spark: SparkSession, source_dir: str, result_table: str | None = None) -> DataFrame:
    """A result table in which sellers who offer the same SKU each keep their own recommendations."""
    table = result_table or f"by_seller_{uuid.uuid4().hex[:12]}"
    sources = load_sources(spark, source_dir)
    if not spark.catalog.tableExists(table):
        stored = read_table(spark, source_dir, "recommendations")
        storage.create_result_table(
            spark, table, fresh_path(spark, "tables", table), storage.with_sellers(stored, sources.products, sources.sales_funnel),
            storage.SELLER_RECOMMENDATIONS, storage.SELLER_KEY,
        )
    both = sources.sales_funnel.unionByName(read_table(spark, source_dir, "shared_sales"))
    runs.run_recommendations(spark, replace(sources, sales_funnel=both), table, count_stages=False)
    return spark.table(table)


def audit_stored_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored recommendations next to what the data loaded by then gives (nothing written)."""
    return audit.audit_recommendations(load_sources(spark, source_dir), read_table(spark, source_dir, "recommendations"))


def resume_after_stop(
    spark: SparkSession, source_dir: str, run_id: str = MANUAL_RUN_ID, result_table: str | None = None
) -> DataFrame:
    """Whole job saving every stage under the run folder, reusing stages saved earlier.

    A restarted run stores its result in the same table as the stopped one.
    """
    run_tag = hashlib.sha1(run_id.encode()).hexdigest()[:12]
    table = runs.result_table(spark, source_dir, result_table or f"run_{run_tag}_{_source_tag(source_dir)}")
    result = runs.run_recommendations(
        spark, load_sources(spark, source_dir), table, run_id=run_id,
        runs_root=f"{workspace_dir(spark)}/runs/{_source_tag(source_dir)}",
    )
    return _result_columns(result.best)


def backfill_recommendations(spark: SparkSession, source_dir: str, result_table: str | None = None) -> DataFrame:
    """Best pressure for every past SKU-day, upserted into ``result_table``."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    best = _result_columns(backfill.backfill_best(stages["history_features"]))
    staged = stage_table(best, fresh_path(spark, "staging", "backfill"))
    table = runs.result_table(spark, source_dir, result_table)
    storage.upsert(
        spark, table, storage.prepare_for_storage(staged),
        f"{workspace_dir(spark)}/tables/{table}",
    )
    return staged


def upsert_results(spark: SparkSession, source_dir: str, result_table: str | None = None) -> DataFrame:
    """The stored result table after upserting every seller's recommendations."""
    table = runs.result_table(spark, source_dir, result_table)
    result = runs.run_recommendations(spark, load_sources(spark, source_dir), table, count_stages=False)
    return result.table


def prepare_for_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller's recommendations rounded to the stored types."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return storage.prepare_for_storage(stages["best_pressure"])


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows produced by each stage of the whole job, counted while it runs."""
    result = runs.run_recommendations(spark, load_sources(spark, source_dir), None)
    counts = result.stage_rows()
    rows = [(name, counts[name]) for name in pipeline.STAGE_NAMES]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def stage_checkpoint(spark: SparkSession, source_dir: str, run_id: str = MANUAL_RUN_ID) -> DataFrame:
    """The cleaned sales stage saved as a headed CSV under the run folder and read back."""
    sales = extract_sales(spark, source_dir)
    folder = f"{workspace_dir(spark)}/runs/{_source_tag(source_dir)}/{run_folder_name(run_id)}"
    path = f"{folder}/extract_sales"
    write_csv_checkpoint(sales, path)
    return read_csv_checkpoint(spark, path, sales.schema)


def write_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ad_stats written to ad_stats_copy with overwrite, append, then a refused errorifexists."""
    ad_stats = read_table(spark, source_dir, "ad_stats")
    name = "ad_stats_copy"
    path = fresh_path(spark, "tables", name)
    sinks.write_table(ad_stats, name, "overwrite", path)
    sinks.write_table(ad_stats, name, "append", path)
    try:
        sinks.write_table(ad_stats, name, "errorifexists", path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError("errorifexists wrote over an existing table")
    return spark.table(name)


def export_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored recommendations exported as Parquet, one folder per stats_date, read back."""
    stored = read_table(spark, source_dir, "recommendations")
    path = f"{workspace_dir(spark)}/exports/{_source_tag(source_dir)}/recommendations"
    sinks.export_partitioned(stored, path, "stats_date")
    return spark.read.schema(stored.schema).parquet(path).select(*stored.columns)


def read_seller_slice(spark: SparkSession, source_dir: str, seller: str = HOT_SELLER) -> DataFrame:
    """Every sales_funnel row of one seller, bound as a named parameter."""
    return tables.read_seller_slice(spark, source_dir, "sales_funnel", seller)


LOADS_PER_DAY = """
    SELECT date_period, count(*) AS loads, CAST(sum(revenue) AS DECIMAL(28, 4)) AS revenue
    FROM sales_funnel
    WHERE customer_key = :seller AND date_period BETWEEN :first_day AND :last_day
    GROUP BY date_period
"""
MARCH = {"seller": HOT_SELLER, "first_day": dt.date(2026, 3, 1), "last_day": dt.date(2026, 3, 31)}


def read_query(
    spark: SparkSession, source_dir: str, query: str = LOADS_PER_DAY, values: dict[str, object] = MARCH
) -> DataFrame:
    """A caller's own query over the source tables, its values bound by name."""
    return tables.read_query(spark, source_dir, query, values)


def recommendation_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What followed each stored recommendation: ad pressure and daily profit, a week before and after."""
    results = outcomes.daily_results(
        extract_sales(spark, source_dir), extract_advertising(spark, source_dir), extract_unit_cost(spark, source_dir)
    )
    return outcomes.recommendation_outcomes(read_table(spark, source_dir, "recommendations"), results)


def recommendation_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a new batch of recommendations differs from the stored table."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    batch = storage.prepare_for_storage(stages["best_pressure"])
    stored = read_table(spark, source_dir, "recommendations")
    return storage.compare_with_stored(batch, stored)


def latest_stored_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored recommendation with the latest stats_date per SKU."""
    stored = read_table(spark, source_dir, "recommendations")
    return top1(stored, ["sku"], [F.col("stats_date").desc()])


# ---------------------------------------------------------------------------
# Decision variants
# ---------------------------------------------------------------------------

CUSTOM_GRID = tuple(range(0, 51, 5))


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return forecast.latest_rows(stages["history_features"])


def optimal_pressure_custom_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best pressure per SKU when only 0, 5, ..., 50 may be chosen."""
    return _result_columns(variants.best_over_grid(_latest(spark, source_dir), CUSTOM_GRID))


def optimal_pressure_real_redemption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best pressure per SKU when only the share of order value really paid for counts."""
    return outcomes.best_with_real_redemption(
        _latest(spark, source_dir), read_table(spark, source_dir, "settlements")
    )


def allocate_ad_budget(spark: SparkSession, source_dir: str, share: float = budget.SHARE) -> DataFrame:
    """Each seller's budget, a share of what the best pressures cost, spread where it earns most."""
    return budget.allocate_budget(_latest(spark, source_dir), share)


def optimal_price_and_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most profitable price and ad pressure per SKU, chosen together (nothing written)."""
    return variants.best_price_and_pressure(_latest(spark, source_dir))


def refine_optimal_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coarse-to-fine best pressure: step-10 grid, then every integer near its winner."""
    return _result_columns(variants.refine_best(_latest(spark, source_dir)))


def coefficient_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best pressure per SKU under four named parameter sets."""
    return variants.sensitivity(_latest(spark, source_dir))


def profit_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit gained per SKU by moving today's pressure to the recommended one."""
    return variants.profit_uplift(_latest(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's forecast at the pressure actually used versus what was observed."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return variants.backtest(stages["history_features"])


def model_override(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario forecasts with supplied position and CR1 models replacing the formulas."""
    from adoptima.operators.models import LinearPressureModel, ScaledPressureModel

    stages = pipeline.build_stages(load_sources(spark, source_dir))
    models = {
        "position": LinearPressureModel(intercept=40.0, slope=-0.5),
        "cr1": ScaledPressureModel(scale=0.02, divisor=10.0),
    }
    scenarios = pipeline.public_view("pressure_scenarios", stages["pressure_scenarios"])
    predicted = forecast.add_forecasts(scenarios, DEFAULT_PARAMS, models)
    return predicted.select(*pipeline.SCENARIO_KEYS, "stats_date", *forecast.FORECAST_COLUMNS)


# ---------------------------------------------------------------------------
# Reports and checks
# ---------------------------------------------------------------------------


def late_loads_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late sales and ad rows per seller and the largest delay."""
    return reports.late_loads(load_sources(spark, source_dir))


def ad_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad SKU-days loaded with differing figures, first load versus the one in force."""
    return reports.ad_restatements(read_table(spark, source_dir, "ad_stats"))


def duplicate_funnel_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales SKU-days loaded more than once and the row the cleaning keeps."""
    return reports.duplicate_funnel_rows(read_table(spark, source_dir, "sales_funnel"))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys without a match in their reference table, per check and seller."""
    return reports.orphan_keys(load_sources(spark, source_dir))


def offer_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose unit costs sit under several articles."""
    return reports.offer_fanout(extract_unit_cost(spark, source_dir))


def history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of each product's daily history."""
    return reports.history_coverage(_stage(spark, source_dir, "daily_metrics"))


def price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """First versus latest recorded price per product."""
    return reports.price_drift(read_table(spark, source_dir, "prices"))


def cost_source_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, products costed from a recorded unit cost versus from the margin."""
    return reports.cost_sources(_latest(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest measured day and load time per seller and loaded source."""
    return reports.source_freshness(load_sources(spark, source_dir))


def sku_seller_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs found under more than one seller."""
    return reports.sku_seller_conflicts(load_sources(spark, source_dir))


def quarantine_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected sales rows with their reason, written to a quarantine table and read back."""
    rejected = reports.quarantine_reasons(read_table(spark, source_dir, "sales_funnel"))
    return stage_table(rejected, f"{workspace_dir(spark)}/quarantine/{_source_tag(source_dir)}/sales_funnel")


def _uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit_uplift(spark, source_dir)


def seller_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: products to raise, lower or keep, and the expected gain."""
    return reports.seller_summary(_uplift(spark, source_dir), read_table(spark, source_dir, "sellers"))


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: products, mean pressures and total expected profit."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return reports.category_summary(stages["best_pressure"], stages["extract_categories"])


def top_uplift_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products per seller with the largest expected gain."""
    return reports.top_uplift(_uplift(spark, source_dir))


def negative_profit_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose best expected profit is still negative."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return reports.negative_profit(forecast.pick_best(
        stages["expected_profit"], ["unit_cost_price", forecast.PRESSURE, "expected_profit"]
    ))


def forecast_error_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast accuracy of impressions and orders per product type."""
    stages = pipeline.build_stages(load_sources(spark, source_dir))
    return reports.forecast_error_by_type(
        variants.backtest(stages["history_features"]), stages["extract_categories"]
    )


def ad_spend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ad spend, revenue and spend share per seller from the loads in force."""
    return reports.ad_spend_daily(read_table(spark, source_dir, "ad_stats"))


def funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel totals per seller from the cleaned sales rows."""
    return reports.funnel_daily(extract_sales(spark, source_dir))


def pressure_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of today's ad pressure per top-level category."""
    return reports.pressure_distribution(
        extract_advertising(spark, source_dir), extract_categories(spark, source_dir)
    )


def approx_pressure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate pressure quantiles per top-level category."""
    return reports.pressure_quantiles(
        extract_advertising(spark, source_dir), extract_categories(spark, source_dir)
    )


def approx_distinct_skus_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products with sales rows per seller and day."""
    return reports.distinct_skus_daily(read_table(spark, source_dir, "sales_funnel"))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every declared not-null, primary-key and unique rule."""
    names = ["categories", "products", "ad_stats", "prices", "costs", "sellers", "sales_funnel", "recommendations"]
    return quality.check_constraints(spark, {n: read_table(spark, source_dir, n) for n in names})


# ---------------------------------------------------------------------------
# Learned coefficients
# ---------------------------------------------------------------------------


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.build_stages(load_sources(spark, source_dir))["history_features"]


def fit_position_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how strongly search position reacts to a pressure change."""
    return learning.fit_position_response(_history(spark, source_dir))


def fit_conversion_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how cart conversion rises with pressure."""
    return learning.fit_conversion_response(_history(spark, source_dir))


def learned_optimal_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best pressure using category slopes learned from history."""
    # Both fits and the decision read the history, which is computed once.
    history = stage_table(
        _history(spark, source_dir).drop(*features.SALES_ROW_COLUMNS), fresh_path(spark, "staging", "history")
    )
    latest = forecast.latest_stored_rows(history)
    return _result_columns(
        learning.learned_best(
            latest, learning.fit_position_response(history), learning.fit_conversion_response(history)
        )
    )


MODEL_DATES = tuple(dt.date(2026, month, 1) for month in range(3, 7))


def stored_model_backtest(
    spark: SparkSession, source_dir: str, model_table: str | None = None, dates: tuple[dt.date, ...] = MODEL_DATES
) -> DataFrame:
    """Coefficients learned monthly and kept in ``model_table``, tested on later days against the fixed ones."""
    table = model_table or f"coefficients_{uuid.uuid4().hex[:12]}"
    # Read by two fits and the test, computed once.
    history = stage_table(
        _history(spark, source_dir).drop(*features.SALES_ROW_COLUMNS), fresh_path(spark, "staging", "history")
    )
    learning.store_models(history, table, dates)
    return learning.model_backtest(history, spark.table(table), {*dates, *learning.stored_dates(spark, table)})


def fit_impressions_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the impressions model; report its coefficients and held-out error."""
    _, report = learning.fit_impressions(_history(spark, source_dir))
    return report


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> StreamPaths:
    return StreamPaths(f"{workspace_dir(spark)}/streams/{_source_tag(source_dir)}/{name}")


def stream_latest_ad_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad load in force per SKU-day, kept current by a streaming job over ad_stats."""
    paths = _stream_paths(spark, source_dir, "ad_loads")
    streaming.keep_latest_ad_loads(spark, source_dir, "ad_stats.parquet*", paths)
    return streaming.kept_advertising(spark, paths)


def stream_ad_spend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ad spend per seller, kept current from the streamed loads in force."""
    paths = _stream_paths(spark, source_dir, "ad_loads")
    streaming.keep_latest_ad_loads(spark, source_dir, "ad_stats.parquet*", paths)
    return streaming.kept_ad_spend_daily(spark, paths)


def stream_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned one-row-per-SKU-day sales table, kept current by a streaming job."""
    paths = _stream_paths(spark, source_dir, "sales")
    sellers = streaming.sellers_of(spark, source_dir)
    streaming.keep_clean_sales(spark, source_dir, "sales_funnel.parquet*", sellers, paths)
    return streaming.kept_sales(spark, paths, sellers)


def stream_funnel_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel totals per seller, revised as better reloads stream in."""
    paths = _stream_paths(spark, source_dir, "sales")
    sellers = streaming.sellers_of(spark, source_dir)
    streaming.keep_clean_sales(spark, source_dir, "sales_funnel.parquet*", sellers, paths)
    return streaming.kept_funnel_daily(spark, paths, sellers)


def stream_recommendation_refresh(
    spark: SparkSession, source_dir: str, result_table: str | None = None
) -> DataFrame:
    """Stored recommendations after refreshing every product whose rows streamed in.

    A further call with the same table goes on where the last one ended.
    """
    table = runs.result_table(spark, source_dir, result_table or f"refreshed_{_source_tag(source_dir)}")
    refresh.refresh_recommendations(spark, source_dir, table, StreamPaths(runs.stream_folder(spark, table)))
    return spark.table(table)


def stale_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stored recommendation is older than their newest qualifying sales day."""
    return reports.stale_recommendations(
        extract_sales(spark, source_dir), read_table(spark, source_dir, "recommendations")
    )
