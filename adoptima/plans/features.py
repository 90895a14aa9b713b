"""Feature build: the mart, the daily aggregate and the history features.

Plan shape. The cleaned sales rows and the advertising rows in force are both
ranked on (seller, SKU, day) and joined on that key without a further
shuffle. One exchange then clusters the rows by (seller, SKU); the joins to
products, first prices and unit costs, the daily aggregate, the 34 history
windows, the latest-row pick, the scenario expansion and the best pick all
reuse that partitioning. Inputs are never trimmed by date: lags reach 30
days back and each SKU keeps its own latest day.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.functions.numeric import clip
from adoptima.operators.calendar import Lag, TrailingMean, add_calendar_features
from adoptima.params import DEFAULT_PARAMS, ForecastParams

SERIES_KEYS = ["customer_key", "sku"]
DAY_KEYS = ["customer_key", "sku", "stats_date"]

NAME_COLUMNS = [
    "sku", "stats_date", "category_1_name", "category_2_name", "type_name", "product",
    "model", "offer_id", "project_index", "customer_key", "company_name",
]
# Columns that a product-day's single cleaned sales row fixes. They are picked, not grouped by,
# so plans that do not use them never read or shuffle the long titles.
SALES_ROW_COLUMNS = ["product", "model", "project_index", "company_name"]
GROUP_KEYS = [name for name in NAME_COLUMNS if name not in SALES_ROW_COLUMNS]
SUM_COLUMNS = [
    "added_to_cart_total", "units_ordered", "unique_visitors_product_page",
    "search_and_catalog_impressions", "added_to_cart_from_product_page", "ordered_amount",
]
MEAN_COLUMNS = ["search_and_catalog_position", "price_elasticity_conversion_views_to_order"]
MAX_COLUMNS = [
    "id", "created_at", "advertising_budget_today", "advertising_pressure_today",
    "product_price", "morning_price_unchanged", "unit_cost_price", "base_fixed_cost_per_unit",
    "redemption_prct", "unit_margin", "cr1", "cr2",
]
MEASURES = [
    "id", "created_at", "added_to_cart_total", "units_ordered", "unique_visitors_product_page",
    "search_and_catalog_impressions", "added_to_cart_from_product_page", "ordered_amount",
    "search_and_catalog_position", "price_elasticity_conversion_views_to_order",
    "advertising_budget_today", "advertising_pressure_today", "product_price",
    "morning_price_unchanged", "unit_cost_price", "base_fixed_cost_per_unit",
    "redemption_prct", "unit_margin", "cr1", "cr2",
]
FEATURE_COLUMNS = NAME_COLUMNS + MEASURES
_NOT_DOUBLE = {"id", "created_at"}


#: Sales rows of one task, about. Joined, sorted and aggregated at once, a row takes about a kilobyte.
ROWS_PER_TASK = 250_000
#: Below so many sales rows Spark chooses the tasks.
FEW_ROWS = 4 * ROWS_PER_TASK


def product_tasks(sales_funnel: DataFrame) -> int | None:
    """Tasks among which the products' histories are divided, or None if Spark may choose.

    Spark sizes tasks by compressed bytes, of which a sales row has few, so a
    task would get more rows than fit its memory. The rows are counted in the
    footers of the Parquet files that ``sales_funnel`` reads.
    """
    files = [unquote(name) for name in sales_funnel.inputFiles() if name.endswith(".parquet")]
    spark = sales_funnel.sparkSession
    rows = spark.read.schema(sales_funnel.schema).parquet(*files).count() if files else 0
    if rows < FEW_ROWS:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)


def feature_mart(
    sales: DataFrame,
    categories: DataFrame,
    advertising: DataFrame,
    prices: DataFrame,
    unit_costs: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join every cleaned sales row with its product, price, cost and ad rows.

    All joins match ``customer_key`` too. ``offer_id`` comes only from the
    product row. A sales row matching k unit-cost articles appears k times.
    With ``tasks`` the products are dealt out to so many tasks (:func:`product_tasks`).
    """
    ads = advertising.select(
        *DAY_KEYS, "advertising_budget_today", "advertising_pressure_today"
    )
    product_names = categories.select(
        *SERIES_KEYS, "offer_id", "category_1_name", "category_2_name", "type_name"
    )
    price_rows = prices.select(
        *SERIES_KEYS, "morning_price_unchanged", "price_elasticity_conversion_views_to_order"
    )
    cost_rows = unit_costs.select(*SERIES_KEYS, "unit_cost_price")
    with_ads = sales.join(ads, DAY_KEYS, "left")
    joined = (
        (with_ads.repartition(tasks, *SERIES_KEYS) if tasks else with_ads)
        .join(product_names, SERIES_KEYS, "left")
        .join(price_rows, SERIES_KEYS, "left")
        .join(cost_rows, SERIES_KEYS, "left")
    )
    filled = joined.withColumns(
        {
            "advertising_budget_today": F.coalesce(F.col("advertising_budget_today"), F.lit(0.0)),
            "advertising_pressure_today": F.coalesce(
                F.col("advertising_pressure_today").cast("double"), F.lit(0.0)
            ),
            "base_fixed_cost_per_unit": F.lit(params.base_fixed_cost_per_unit).cast("double"),
        }
    )
    return filled.select(
        *[F.col(c) for c in NAME_COLUMNS],
        *[F.col(c) if c in _NOT_DOUBLE else F.col(c).cast("double").alias(c) for c in MEASURES],
    )


def daily_metrics(mart: DataFrame) -> DataFrame:
    """One metrics row per SKU and day: sums, means and maxima over the mart rows."""
    clipped = mart.withColumns(
        {c: clip(F.col(c), 0.0, 1.0) for c in ("cr1", "cr2", "redemption_prct")}
    )
    aggregates = {}
    for c in SUM_COLUMNS:
        aggregates[c] = F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    for c in MEAN_COLUMNS:
        aggregates[c] = F.avg(c).alias(c)
    for c in MAX_COLUMNS:
        aggregates[c] = F.max(c).alias(c)
    grouped = clipped.groupBy(*GROUP_KEYS).agg(
        *[F.any_value(c).alias(c) for c in SALES_ROW_COLUMNS], *[aggregates[c] for c in MEASURES]
    )
    return grouped.select(*FEATURE_COLUMNS)


LAG_ONE_DAY = [
    ("cr1", "cr1_yesterday"),
    ("cr2", "cr2_yesterday"),
    ("advertising_budget_today", "advertising_budget_yesterday"),
    ("advertising_pressure_today", "advertising_pressure_yesterday"),
    ("search_and_catalog_impressions", "impressions_yesterday"),
    ("search_and_catalog_position", "search_and_catalog_position_yesterday"),
    ("added_to_cart_total", "added_to_cart_yesterday"),
]
LAG_DAYS = (2, 9, 10, 11, 12, 13, 14)
MEAN_DAYS = (5, 15, 30)


def history_specs() -> list[Lag | TrailingMean]:
    specs: list[Lag | TrailingMean] = [Lag(src, dst, 1) for src, dst in LAG_ONE_DAY]
    for days in LAG_DAYS:
        specs += [
            Lag("cr1", f"cr1_m{days}", days),
            Lag("cr2", f"cr2_m{days}", days),
            Lag("search_and_catalog_impressions", f"impressions_m{days}", days),
        ]
    for days in MEAN_DAYS:
        specs += [
            TrailingMean("cr1", f"cr1_avg{days}", days),
            TrailingMean("cr2", f"cr2_avg{days}", days),
        ]
    return specs


HISTORY_FEATURE_COLUMNS = [spec.target for spec in history_specs()]


def with_history_features(daily: DataFrame) -> DataFrame:
    """The daily rows with the 28 calendar lags and 6 trailing means added."""
    return add_calendar_features(daily, SERIES_KEYS, "stats_date", history_specs())


def history_features(daily: DataFrame) -> DataFrame:
    """The three key columns and the 34 history features of every daily row."""
    return with_history_features(daily).select(*DAY_KEYS, *HISTORY_FEATURE_COLUMNS)
