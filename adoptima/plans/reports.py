"""Operational reports over the sources and the decision.

Each report is one or two aggregations with map-side partial aggregation,
so a seller holding a third of all rows costs one partial aggregate per
task, not one giant group. "First" and "latest" picks inside a group are
``min``/``max`` of a struct (lexicographic order), computed in the same
aggregate pass; arrays are only built over bounded groups (the articles of
one product, the sellers of one SKU).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptima.operators.topn import top_n
from adoptima.plans import extract
from adoptima.sources.tables import Sources

# ---------------------------------------------------------------------------
# Source health
# ---------------------------------------------------------------------------


def late_loads(sources: Sources) -> DataFrame:
    """Rows, late rows (two or more days after the day measured) and the largest delay per seller."""
    parts = []
    for name in ("sales_funnel", "ad_stats"):
        df = getattr(sources, name)
        delay = F.datediff(F.to_date("date_load"), F.col("date_period"))
        parts.append(
            df.groupBy("customer_key").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(delay >= 2).alias("late_rows"),
                F.max(delay).cast("int").alias("max_delay_days"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return parts[0].unionByName(parts[1])


def ad_restatements(ad_stats: DataFrame) -> DataFrame:
    """Ad SKU-days loaded with differing figures: the first load versus the one in force."""
    row = F.struct("expences", "revenue", "date_load")
    first = F.min(F.struct("date_load", "expences", "revenue"))
    in_force = F.max_by(
        F.struct("expences", "revenue"),
        F.when(
            F.col("revenue") > 0,
            F.struct(F.col("date_load"), -F.col("expences"), -F.col("revenue")),
        ),
    )
    grouped = ad_stats.groupBy("customer_key", "models_sku", "date_period").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
        first.alias("__first"),
        in_force.alias("__final"),
    )
    varied = grouped.filter(~F.col("__lo").eqNullSafe(F.col("__hi")))
    changed = (
        F.col("__final").isNull()
        | ~F.col("__final.expences").eqNullSafe(F.col("__first.expences"))
        | ~F.col("__final.revenue").eqNullSafe(F.col("__first.revenue"))
    )
    return varied.select(
        "customer_key",
        F.col("models_sku").alias("sku"),
        "date_period",
        "loads",
        F.col("__first.expences").alias("first_expences"),
        F.col("__first.revenue").alias("first_revenue"),
        F.col("__final.expences").alias("final_expences"),
        F.col("__final.revenue").alias("final_revenue"),
        changed.alias("changed"),
    )


def duplicate_funnel_rows(sales_funnel: DataFrame) -> DataFrame:
    """Sales SKU-days with several rows, and the id the cleaning keeps."""
    valid = extract.sales_row_valid()
    grouped = sales_funnel.groupBy("customer_key", "sku", "date_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct("position_category").alias("distinct_positions"),
        F.min(F.when(valid, F.struct("position_category", "id"))).alias("__kept"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        "customer_key", "sku", "date_period", "rows", "valid_rows", "distinct_positions",
        F.col("__kept.id").alias("kept_id"),
    )


def _orphans(pairs: DataFrame, products: DataFrame, check: str) -> DataFrame:
    keys = products.select("customer_key", "sku").distinct()
    missing = pairs.distinct().join(keys, ["customer_key", "sku"], "left_anti")
    return missing.groupBy("customer_key").agg(F.count(F.lit(1)).alias("keys")).select(
        F.lit(check).alias("check_name"), "customer_key", "keys"
    )


def orphan_keys(sources: Sources) -> DataFrame:
    """Keys without a match in their reference table, per check and seller."""
    products = sources.products
    checks = [
        _orphans(sources.sales_funnel.select("customer_key", "sku"), products, "sales_sku_without_product"),
        _orphans(
            sources.ad_stats.select("customer_key", F.col("models_sku").alias("sku")),
            products, "ad_sku_without_product",
        ),
        _orphans(
            sources.prices.select("customer_key", F.col("product_id").alias("sku")),
            products, "price_sku_without_product",
        ),
        _orphans(
            sources.costs.select("customer_key", F.col("marketplace_product_id").alias("sku")),
            products, "cost_sku_without_product",
        ),
    ]
    types = sources.categories.select("type_id").distinct()
    unknown = (
        products.select("customer_key", "sku", "type_id")
        .join(types, "type_id", "left_anti")
        .select("customer_key", "sku")
        .distinct()
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("keys"))
        .select(F.lit("product_type_unknown").alias("check_name"), "customer_key", "keys")
    )
    unregistered = (
        sources.sales_funnel.select("customer_key")
        .distinct()
        .join(sources.sellers.select("customer_key").distinct(), "customer_key", "left_anti")
        .select(F.lit("seller_unregistered").alias("check_name"), "customer_key", F.lit(1).cast("long").alias("keys"))
    )
    result = checks[0]
    for part in checks[1:] + [unknown, unregistered]:
        result = result.unionByName(part)
    return result.filter(F.col("keys") > 0)


def offer_fanout(unit_costs: DataFrame) -> DataFrame:
    """Products with unit costs under several articles (the factor their daily sums get)."""
    grouped = unit_costs.groupBy("customer_key", "sku").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("unit_cost_price").alias("min_cost"),
        F.max("unit_cost_price").alias("max_cost"),
        F.array_sort(F.collect_list("offer_id")).alias("offers"),
    )
    return grouped.filter(F.col("articles") > 1)


def history_coverage(daily: DataFrame) -> DataFrame:
    """How complete each product's daily history is."""
    window = Window.partitionBy("customer_key", "sku").orderBy("stats_date")
    previous = F.lag("stats_date").over(window)
    stepped = daily.select(
        "customer_key", "sku", "stats_date",
        F.datediff(F.col("stats_date"), previous).alias("__step"),
    )
    grouped = stepped.groupBy("customer_key", "sku").agg(
        F.min("stats_date").alias("first_date"),
        F.max("stats_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.max(F.greatest(F.col("__step") - 1, F.lit(0))), F.lit(0)).cast("int").alias("longest_gap"),
        F.count_if(F.col("__step") == 1).alias("lag1_hits"),
    )
    span = (F.datediff(F.col("last_date"), F.col("first_date")) + 1).cast("int")
    return grouped.select(
        "customer_key", "sku", "first_date", "last_date", "days",
        span.alias("span_days"),
        (span - F.col("days")).cast("long").alias("gap_days"),
        "longest_gap", "lag1_hits",
    )


def price_drift(prices: DataFrame) -> DataFrame:
    """First (as the forecasts use it) and latest price per product, and their relative change."""
    first = F.min(
        F.struct("created_at", "price", F.col("offer_id").isNull().alias("n"), "offer_id")
    )
    latest = F.max(F.struct("created_at", "price"))
    grouped = prices.groupBy("customer_key", "product_id").agg(
        first.alias("__first"), latest.alias("__latest"),
        F.count_distinct("price").alias("price_values"),
    )
    first_price = F.col("__first.price")
    latest_price = F.col("__latest.price")
    drift = F.when(first_price != 0, (latest_price / first_price).cast("double") - 1.0)
    return grouped.select(
        "customer_key", F.col("product_id").alias("sku"),
        first_price.alias("first_price"), latest_price.alias("latest_price"),
        "price_values", drift.alias("drift"),
    )


def cost_sources(latest: DataFrame) -> DataFrame:
    """Per seller: products priced from a recorded unit cost versus from the margin."""
    grouped = latest.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("unit_cost_price") > 0).alias("unit_cost"),
        F.count_if(F.col("product_price").isNull()).alias("no_price"),
    )
    return grouped.select(
        "customer_key", "skus", "unit_cost",
        (F.col("skus") - F.col("unit_cost")).alias("margin_fallback"), "no_price",
    ).select("customer_key", "skus", "unit_cost", "margin_fallback", "no_price")


def source_freshness(sources: Sources) -> DataFrame:
    """Rows, latest measured day and latest load per seller in each loaded source."""
    specs = [
        ("sales_funnel", "date_period", "date_load"),
        ("ad_stats", "date_period", "date_load"),
        ("prices", None, "created_at"),
        ("costs", None, "date_load"),
    ]
    parts = []
    for name, period, load in specs:
        df = getattr(sources, name)
        max_period = F.max(period) if period else F.lit(None).cast("date")
        parts.append(
            df.groupBy("customer_key").agg(
                F.count(F.lit(1)).alias("rows"),
                max_period.alias("max_period"),
                F.max(load).alias("max_load"),
            ).select(F.lit(name).alias("table_name"), "customer_key", "rows", "max_period", "max_load")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def sku_seller_conflicts(sources: Sources) -> DataFrame:
    """SKUs that appear under more than one seller in any source."""
    pairs = (
        sources.products.select("sku", "customer_key")
        .unionByName(sources.sales_funnel.select("sku", "customer_key"))
        .unionByName(sources.ad_stats.select(F.col("models_sku").alias("sku"), "customer_key"))
        .unionByName(sources.prices.select(F.col("product_id").alias("sku"), "customer_key"))
        .unionByName(sources.costs.select(F.col("marketplace_product_id").alias("sku"), "customer_key"))
        .filter(F.col("customer_key").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("sku").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.array_sort(F.collect_list("customer_key")).alias("seller_keys"),
    )
    return grouped.filter(F.col("sellers") > 1)


def quarantine_reasons(sales_funnel: DataFrame) -> DataFrame:
    """Sales rows the cleaning rejects, each with its first failing reason."""
    reason = (
        F.when(F.col("position_category").isNull(), F.lit("position_missing"))
        .when(F.col("conv_tocart").isNull(), F.lit("conversion_missing"))
        .when(F.col("ordered_units").isNull() | (F.col("ordered_units") <= 0), F.lit("no_units"))
    )
    return sales_funnel.select(
        "id", "customer_key", "sku", "date_period", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Decision summaries
# ---------------------------------------------------------------------------


def seller_summary(uplift: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: products to raise, lower or keep, and the total expected gain."""
    grouped = uplift.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("optimal_pressure") > F.col("current_pressure")).alias("raise"),
        F.count_if(F.col("optimal_pressure") < F.col("current_pressure")).alias("lower"),
        F.count_if(F.col("optimal_pressure") == F.col("current_pressure")).alias("keep"),
        F.sum("uplift").alias("total_uplift"),
        F.sum("optimal_profit").alias("total_expected_profit"),
        F.avg(F.col("optimal_pressure").cast("double")).alias("mean_optimal_pressure"),
        F.avg("current_pressure").alias("mean_current_pressure"),
    )
    return grouped.join(extract.seller_register(sellers), "customer_key", "left").select(
        "customer_key", "project_index", "skus", "raise", "lower", "keep", "total_uplift",
        "total_expected_profit", "mean_optimal_pressure", "mean_current_pressure",
    )


CATEGORY_NAMES = ["category_1_name", "category_2_name", "type_name"]


def category_summary(best: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category triple: products, mean current and optimal pressure, total profit."""
    names = categories.select("customer_key", "sku", *CATEGORY_NAMES)
    joined = best.join(names, ["customer_key", "sku"], "left")
    raised = (F.col("optimal_pressure") > F.col("current_pressure")).cast("double")
    return joined.groupBy(*CATEGORY_NAMES).agg(
        F.count(F.lit(1)).alias("skus"),
        F.avg("current_pressure").alias("mean_current_pressure"),
        F.avg(F.col("optimal_pressure").cast("double")).alias("mean_optimal_pressure"),
        F.sum("expected_profit").alias("total_expected_profit"),
        F.avg(raised).alias("share_raise"),
    )


def top_uplift(uplift: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products per seller with the largest expected gain."""
    ranked = top_n(
        uplift, ["customer_key"],
        [F.col("uplift").desc_nulls_last(), F.col("sku").asc()], n, rank_column="place",
    )
    return ranked.select(
        "customer_key", F.col("place").cast("int").alias("place"), "sku",
        "current_pressure", "optimal_pressure", "uplift",
    )


def negative_profit(best_rows: DataFrame) -> DataFrame:
    """Winning scenarios that still lose money, with the source of their unit cost."""
    cost_source = F.when(F.col("unit_cost_price") > 0, F.lit("unit_cost")).otherwise(F.lit("margin"))
    return best_rows.filter(F.col("expected_profit") < 0).select(
        "customer_key", "sku", "stats_date",
        F.col("candidate_pressure").cast("int").alias("optimal_pressure"),
        "expected_profit", cost_source.alias("cost_source"),
    )


def forecast_error_by_type(backtest: DataFrame, categories: DataFrame) -> DataFrame:
    """Forecast accuracy of impressions and orders per product type."""
    names = categories.select("customer_key", "sku", "type_name")
    joined = backtest.join(names, ["customer_key", "sku"], "left")
    error = F.col("expected_orders") - F.col("actual_orders")
    return joined.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("expected_impressions") - F.col("actual_impressions"))).alias("mae_impressions"),
        F.avg(F.abs(error)).alias("mae_orders"),
        F.avg(F.when(F.col("actual_orders") > 0, F.abs(error) / F.col("actual_orders"))).alias("mape_orders"),
        F.avg(error).alias("bias_orders"),
    )


def ad_spend_daily(ad_stats: DataFrame) -> DataFrame:
    """Daily spend, attributed revenue and spend share per seller from the loads in force."""
    kept = extract.latest_valid_ad_loads(ad_stats)
    return daily_spend(kept.select("customer_key", "date_period", "expences", "revenue"))


def daily_spend(kept: DataFrame) -> DataFrame:
    grouped = kept.groupBy("customer_key", "date_period").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("expences").alias("spend"),
        F.sum("revenue").alias("revenue"),
    )
    return grouped.select(
        "customer_key", "date_period", "skus",
        F.col("spend").cast("decimal(28,4)").alias("spend"),
        F.col("revenue").cast("decimal(28,4)").alias("revenue"),
        F.try_divide(F.col("spend"), F.col("revenue")).cast("double").alias("spend_share"),
    )


def _rate(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def funnel_daily(sales: DataFrame) -> DataFrame:
    """Daily funnel totals per seller from the cleaned sales rows."""
    grouped = sales.groupBy("customer_key", "stats_date").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("search_and_catalog_impressions").alias("impressions"),
        F.sum("added_to_cart_total").alias("carts"),
        F.sum("units_ordered").alias("units"),
        F.sum("ordered_amount").alias("revenue"),
    )
    return grouped.select(
        "customer_key", "stats_date", "skus", "impressions", "carts", "units", "revenue",
        _rate(F.col("carts"), F.col("impressions")).alias("cart_rate"),
        _rate(F.col("units"), F.col("carts")).alias("order_rate"),
    )


def pressure_bucket(pressure: Column) -> Column:
    return (
        F.when(pressure <= 0, F.lit("0"))
        .when(pressure <= 5, F.lit("1-5"))
        .when(pressure <= 10, F.lit("6-10"))
        .when(pressure <= 20, F.lit("11-20"))
        .when(pressure <= 50, F.lit("21-50"))
        .when(pressure <= 100, F.lit("51-100"))
        .otherwise(F.lit(">100"))
    )


def _with_top_category(advertising: DataFrame, categories: DataFrame) -> DataFrame:
    names = categories.select("customer_key", "sku", "category_1_name")
    return advertising.join(names, ["customer_key", "sku"], "left")


def pressure_distribution(advertising: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of ad SKU-days per pressure bucket within each top-level category."""
    joined = _with_top_category(advertising, categories)
    counts = joined.groupBy("category_1_name", pressure_bucket(F.col("advertising_pressure_today")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("sku_days")
    )
    total = F.sum("sku_days").over(Window.partitionBy("category_1_name"))
    return counts.select(
        "category_1_name", "bucket", "sku_days", (F.col("sku_days") / total).alias("share")
    )


def pressure_quantiles(advertising: DataFrame, categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of today's pressure per top-level category."""
    joined = _with_top_category(advertising, categories)
    grouped = joined.groupBy("category_1_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("advertising_pressure_today", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return grouped.select(
        "category_1_name", "rows",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def distinct_skus_daily(sales_funnel: DataFrame) -> DataFrame:
    """Approximate distinct products per seller and day, with the exact row count.

    The sketch grows with what it has counted, so the many small groups stay small.
    """
    return sales_funnel.groupBy("customer_key", "date_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sku", 14)).alias("skus"),
    )


def stale_recommendations(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """Products whose newest cleaned sales day is later than their newest stored recommendation.

    The stored table is keyed by SKU alone, so sales days are compared per SKU
    over all sellers. Products never stored are listed with a null stored date.
    """
    latest_sales = sales.groupBy("sku").agg(F.max("stats_date").alias("latest_sales_date"))
    latest_stored = stored.groupBy("sku").agg(
        F.max_by("optimal_pressure", "stats_date").alias("stored_optimal_pressure"),
        F.max("stats_date").alias("stored_date"),
    )
    joined = latest_sales.join(latest_stored, "sku", "left")
    behind = F.datediff(F.col("latest_sales_date"), F.col("stored_date"))
    return joined.filter(F.col("stored_date").isNull() | (behind > 0)).select(
        "sku", "stored_date", "latest_sales_date", behind.cast("int").alias("days_behind"),
        "stored_optimal_pressure",
    )
