"""Declared schemas of the seven source tables and the result table.

Parquet reads come back nullable whatever was written, so the declared
``NOT NULL`` rules are checked by :mod:`adoptima.plans.quality`, not trusted.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORIES = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("category_1_name", T.StringType()),
    T.StructField("category_2_name", T.StringType()),
    T.StructField("type_name", T.StringType()),
])

SELLERS = T.StructType([
    T.StructField("customer_key", T.StringType()),
    T.StructField("project_index", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("sku", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("customer_key", T.StringType()),
])

AD_STATS = T.StructType([
    T.StructField("models_sku", T.LongType()),
    T.StructField("date_period", T.DateType()),
    T.StructField("expences", T.DecimalType(18, 4)),
    T.StructField("revenue", T.DecimalType(18, 4)),
    T.StructField("date_load", T.TimestampNTZType()),
    T.StructField("customer_key", T.StringType()),
])

PRICES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("customer_key", T.StringType()),
])

COSTS = T.StructType([
    T.StructField("marketplace_product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("self_cost", T.DecimalType(18, 4)),
    T.StructField("date_load", T.TimestampNTZType()),
    T.StructField("customer_key", T.StringType()),
])

_COUNTERS = [
    "hits_view", "hits_view_pdp", "hits_view_search", "hits_tocart", "hits_tocart_pdp",
    "session_view", "session_view_pdp", "session_view_search",
]

SALES_FUNNEL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_load", T.TimestampNTZType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.LongType()),
        T.StructField("date_period", T.DateType()),
        T.StructField("revenue", T.DecimalType(18, 4)),
        T.StructField("ordered_units", T.LongType()),
        T.StructField("position_category", T.DecimalType(10, 4)),
    ]
    + [T.StructField(name, T.LongType()) for name in _COUNTERS]
    + [
        T.StructField("conv_tocart", T.DecimalType(10, 4)),
        T.StructField("conv_tocart_pdp", T.DecimalType(10, 4)),
        T.StructField("conv_tocart_search", T.DecimalType(10, 4)),
    ]
)

RECOMMENDATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stats_date", T.DateType()),
    T.StructField("sku", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("current_pressure", T.DecimalType(10, 4)),
    T.StructField("optimal_pressure", T.DecimalType(10, 4)),
    T.StructField("expected_position", T.DecimalType(12, 4)),
    T.StructField("expected_impressions", T.DecimalType(18, 4)),
    T.StructField("expected_cr1", T.DecimalType(12, 9)),
    T.StructField("expected_cr2", T.DecimalType(12, 9)),
    T.StructField("expected_orders", T.DecimalType(18, 4)),
    T.StructField("expected_profit", T.DecimalType(18, 4)),
    T.StructField("created_at", T.TimestampType()),
])

SETTLEMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_load", T.TimestampNTZType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("sku", T.LongType()),
    T.StructField("date_period", T.DateType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 4)),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "ad_stats": AD_STATS,
    "prices": PRICES,
    "costs": COSTS,
    "sales_funnel": SALES_FUNNEL,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS, "recommendations": RECOMMENDATIONS, "settlements": SETTLEMENTS,
    "shared_sales": SALES_FUNNEL,
}

# Declared keys: primary keys of the sources and of the result, and the
# result's unique business key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("type_id",),
    "products": ("sku",),
    "sellers": ("customer_key",),
    "sales_funnel": ("id",),
    "recommendations": ("id",),
}
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {"recommendations": ("stats_date", "sku")}

# Columns that may be null: only the result's offer_id.
NULLABLE: dict[str, tuple[str, ...]] = {"recommendations": ("offer_id",)}

# Which timestamp marks a row's load time, per loaded source.
LOAD_TIME_COLUMN: dict[str, str] = {
    "sales_funnel": "date_load",
    "ad_stats": "date_load",
    "prices": "created_at",
    "costs": "date_load",
}
