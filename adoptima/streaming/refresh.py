"""Refreshing stored recommendations as new sales and advertising rows arrive.

Each micro-batch yields the (seller, SKU) pairs that just received rows. The
sources are restricted to those products (a semi-join on the pair; the
category tree and the seller register are used whole), the whole job runs
over their complete history, and the result is upserted into the result
table. Products without new rows are not recomputed, and their stored
recommendations stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.plans import runs
from adoptima.sources.schemas import AD_STATS, SALES_FUNNEL
from adoptima.sources.sinks import stage_table
from adoptima.sources.tables import Sources, load_sources
from adoptima.streaming.jobs import StreamPaths, file_stream, run_available

PRODUCT_COLUMN = {
    "products": "sku",
    "sales_funnel": "sku",
    "ad_stats": "models_sku",
    "prices": "product_id",
    "costs": "marketplace_product_id",
}


def restrict_to_products(sources: Sources, keys: DataFrame) -> Sources:
    """Sources limited to the given (customer_key, sku) pairs."""

    def limit(name: str, df: DataFrame) -> DataFrame:
        if name not in PRODUCT_COLUMN:
            return df
        pairs = keys.select("customer_key", F.col("sku").alias(PRODUCT_COLUMN[name]))
        return df.join(pairs, ["customer_key", PRODUCT_COLUMN[name]], "left_semi")

    return sources.map(limit)


def refresh_recommendations(
    spark: SparkSession, folder: str, result_table: str, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Run until the files present now are processed, upserting refreshed products.

    The recomputation reads the same files as the stream, those that have just
    landed included.
    """
    sales_keys = file_stream(spark, folder, "sales_funnel.parquet*", SALES_FUNNEL, max_files).select(
        "customer_key", "sku"
    )
    ad_keys = file_stream(spark, folder, "ad_stats.parquet*", AD_STATS, max_files).select(
        "customer_key", F.col("models_sku").alias("sku")
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        affected = stage_table(batch.filter(F.col("sku").isNotNull()).distinct(), f"{paths.staging}/keys_{epoch_id}")
        if not affected.isEmpty():
            sources = restrict_to_products(load_sources(spark, folder, landed=True), affected)
            runs.run_recommendations(spark, sources, result_table, count_stages=False)

    run_available(sales_keys.unionByName(ad_keys), handle, paths.checkpoint)
