"""Per-source extracts: filter, keep one row per key, derive typed columns.

Each extract works over every seller at once; every key includes
``customer_key``, so restricting the sources to one seller first gives the
same rows as filtering the output. Valid-row filters run before ranking, so
a newer invalid load never hides an older valid one. Every ranking ends in
tie-breakers, so results do not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.functions.numeric import half_ratio_cents, ratio_percent_rounded
from adoptima.operators.joins import join_dimension
from adoptima.operators.topn import top1
from adoptima.params import DEFAULT_PARAMS, ForecastParams


def extract_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every listed product with its three category names (null when the type is unknown)."""
    # type_id is the category tree's key; should a type appear twice, one
    # deterministic row is kept so that products never fan out.
    names = top1(
        categories.filter(F.col("type_id").isNotNull()),
        ["type_id"],
        [
            F.col("category_1_name").asc_nulls_last(),
            F.col("category_2_name").asc_nulls_last(),
            F.col("type_name").asc_nulls_last(),
        ],
    )
    return join_dimension(products, names, ["type_id"], ["customer_key", "sku"]).select(
        "customer_key", "sku", "offer_id", "category_1_name", "category_2_name", "type_name"
    )


def latest_valid_ad_loads(ad_stats: DataFrame) -> DataFrame:
    """The ad_stats row in force per seller, SKU and day: latest load with revenue > 0."""
    valid = ad_stats.filter(F.col("revenue") > 0)
    return top1(
        valid,
        ["customer_key", "models_sku", "date_period"],
        [F.col("date_load").desc(), F.col("expences").asc(), F.col("revenue").asc()],
    )


def extract_advertising(ad_stats: DataFrame) -> DataFrame:
    """Spend ratio and integer pressure from the load in force per SKU and day."""
    return advertising_columns(latest_valid_ad_loads(ad_stats))


def advertising_columns(kept: DataFrame) -> DataFrame:
    """The published advertising columns of ad_stats rows already chosen per SKU-day."""
    return kept.select(
        "customer_key",
        F.col("models_sku").alias("sku"),
        F.col("date_period").alias("stats_date"),
        (F.col("expences") / F.col("revenue")).cast("double").alias("advertising_budget_today"),
        ratio_percent_rounded(F.col("expences"), F.col("revenue"))
        .cast("long")
        .alias("advertising_pressure_today"),
    )


def first_prices(prices: DataFrame) -> DataFrame:
    """The earliest recorded price row per seller and product."""
    return top1(
        prices,
        ["customer_key", "product_id"],
        [F.col("created_at").asc(), F.col("price").asc(), F.col("offer_id").asc_nulls_last()],
    )


def extract_prices(prices: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """First recorded price per product with the constant price elasticity."""
    return first_prices(prices).select(
        "customer_key",
        F.col("product_id").alias("sku"),
        "offer_id",
        F.col("price").alias("morning_price_unchanged"),
        F.lit(params.price_elasticity).cast("int").alias("price_elasticity_conversion_views_to_order"),
    )


def first_costs(costs: DataFrame) -> DataFrame:
    """The earliest recorded cost row per seller and article, compared exactly (case and spaces matter)."""
    return top1(
        costs,
        ["customer_key", "sku"],
        [
            F.col("date_load").asc(),
            F.col("self_cost").asc(),
            F.col("marketplace_product_id").asc(),
        ],
    )


def extract_unit_cost(costs: DataFrame) -> DataFrame:
    """First recorded unit cost per seller article (text ``sku``), mapped to its SKU.

    Ranking happens on the stored article before any renaming.
    """
    return first_costs(costs).select(
        "customer_key",
        F.col("marketplace_product_id").alias("sku"),
        F.col("sku").alias("offer_id"),
        F.col("self_cost").alias("unit_cost_price"),
    )


def sales_row_valid() -> F.Column:
    """A funnel row qualifies with a position, a cart conversion and units ordered."""
    return (
        F.col("position_category").isNotNull()
        & F.col("conv_tocart").isNotNull()
        & (F.col("ordered_units") > 0)
    )


def best_sales_rows(sales_funnel: DataFrame) -> DataFrame:
    """Valid funnel rows, one per seller, SKU and day: lowest position, then smallest id."""
    return top1(
        sales_funnel.filter(sales_row_valid()),
        ["customer_key", "sku", "date_period"],
        [F.col("position_category").asc(), F.col("id").asc()],
    )


def _order_conversion(units: F.Column, carts: F.Column) -> F.Column:
    ratio = units.cast("double") / carts.cast("double")
    bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), ratio))
    return F.when(carts.isNotNull() & (carts != 0), bounded).otherwise(F.lit(0.0))


def _cart_conversion(percent: F.Column) -> F.Column:
    return F.round(percent * F.lit(0.01).cast("decimal(2,2)"), 4).cast("decimal(12,4)")


def seller_register(sellers: DataFrame) -> DataFrame:
    """One project code per seller (the register's key; a repeated key keeps the smallest code)."""
    return sellers.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("project_index").alias("project_index")
    )


def project_sales(rows: DataFrame, sellers: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """The 28 typed columns of a cleaned funnel row, with the seller's project."""
    joined = join_dimension(rows, seller_register(sellers), ["customer_key"], ["sku", "date_period"])
    units = F.col("ordered_units")
    return joined.select(
        F.col("id"),
        F.col("date_load").alias("created_at"),
        F.col("project_index"),
        F.col("customer_key"),
        F.col("company_name"),
        F.col("name").alias("product"),
        F.lit(None).cast("string").alias("model"),
        F.col("sku"),
        F.col("date_period").alias("stats_date"),
        F.round(F.col("revenue"), 0).cast("long").alias("ordered_amount"),
        units.alias("units_ordered"),
        F.round(F.col("position_category"), 2).cast("decimal(12,2)").alias("search_and_catalog_position"),
        F.col("hits_view").alias("impressions"),
        F.col("hits_view_pdp").alias("pdp_impressions"),
        F.col("hits_view_search").alias("search_and_catalog_impressions"),
        F.col("hits_tocart").alias("added_to_cart_total"),
        F.col("hits_tocart_pdp").alias("added_to_cart_from_product_page"),
        F.col("session_view").alias("unique_visitors"),
        F.col("session_view_pdp").alias("unique_visitors_product_page"),
        F.col("session_view_search").alias("unique_visitors_search"),
        _cart_conversion(F.col("conv_tocart")).alias("cr1"),
        _cart_conversion(F.col("conv_tocart_pdp")).alias("cr1_pdp"),
        _cart_conversion(F.col("conv_tocart_search")).alias("cr1_search"),
        _order_conversion(units, F.col("hits_tocart")).alias("cr2"),
        _order_conversion(units, F.col("hits_tocart_pdp")).alias("cr2_pdp"),
        (F.col("revenue") / units.cast("decimal(20,0)")).cast("double").alias("product_price"),
        half_ratio_cents(F.col("revenue"), units.cast("decimal(20,0)")).alias("unit_margin"),
        F.lit(params.redemption_prct).cast("decimal(10,9)").alias("redemption_prct"),
    )


def extract_sales(sales_funnel: DataFrame, sellers: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """One cleaned funnel row per seller, SKU and day."""
    return project_sales(best_sales_rows(sales_funnel), sellers, params)
