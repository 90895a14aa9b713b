"""Checking stored recommendations against what was known when they were stored.

Every stored row has its own cutoff. Instead of one run per cutoff, each row's
question (product, day and cutoff) becomes a seller of its own: the source rows
that it may see are dealt to it under a key made of the question and the real
seller, and one run of the ordinary job answers all questions at once. A
question sees the 30 days before its day, which is as far as features look back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.operators.topn import top1
from adoptima.plans import backfill, extract, pipeline, storage
from adoptima.sources.tables import Sources

LOOKS_BACK = 30


def _question(day: str, stored_at: str) -> Column:
    """A row's day and the moment it was stored, as one word."""
    return F.concat_ws("_", F.date_format(day, "yyyy-MM-dd"), F.unix_micros(stored_at).cast("string"))


def _questions(stored: DataFrame) -> DataFrame:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return stored.select("sku", "stats_date", "created_at").distinct().select(
        F.col("sku").alias("__sku"), F.col("stats_date").alias("__day"), _question("stats_date", "created_at").alias("__question"),
        F.timestamp_add("MICROSECOND", F.unix_micros("created_at"), epoch).alias("__cutoff"),
    )


def known_to(sources: Sources, stored: DataFrame) -> Sources:
    """The sources with a ``customer_key`` per question and seller, each with what the question may see."""
    asked = _questions(stored)

    def deal(rows: DataFrame, sku: str, loaded: str | None = None, day: str | None = None) -> DataFrame:
        sees = F.col(sku) == F.col("__sku")
        if loaded:
            sees &= F.col(loaded) <= F.col("__cutoff")
        if day:
            sees &= F.col(day).between(F.date_sub("__day", LOOKS_BACK), F.col("__day"))
        own = F.concat_ws(" ", "__question", "customer_key").alias("customer_key")
        return rows.join(asked, sees).select(*[own if c == "customer_key" else c for c in rows.columns])

    # What was recorded first stays first, whatever came later.
    return Sources(
        categories=sources.categories, sellers=sources.sellers, products=deal(sources.products, "sku"),
        ad_stats=deal(sources.ad_stats, "models_sku", "date_load", "date_period"),
        prices=deal(extract.first_prices(sources.prices), "product_id", "created_at"),
        costs=deal(extract.first_costs(sources.costs), "marketplace_product_id", "date_load"),
        sales_funnel=deal(sources.sales_funnel, "sku", "date_load", "date_period"),
    )


def audit_recommendations(sources: Sources, stored: DataFrame) -> DataFrame:
    """Each stored row with the pressure and profit computed from the data of its time, and whether they agree.

    ``status`` is 'same', 'different' or 'missing' (nothing could be computed).
    A product that several sellers offer is answered for the first of them.
    """
    history = pipeline.build_stages(known_to(sources, stored))["history_features"]
    asked_day = history.filter(F.date_format("stats_date", "yyyy-MM-dd") == F.left("customer_key", F.lit(10)))
    answers = backfill.backfill_best(asked_day).withColumn("question", F.substring_index("customer_key", " ", 1))
    first = top1(answers, ["question", "sku"], [F.col("customer_key").asc()])
    kept = first.withColumns({"recomputed_pressure": F.col("optimal_pressure"), "recomputed_profit": F.col("expected_profit")})
    rounded = kept.select("question", F.col("sku").alias("answered"), "recomputed_pressure", "recomputed_profit", *[
        column.alias(f"new_{name}") for name, column in storage.stored_values().items()
    ])
    joined = stored.join(
        rounded, (_question("stats_date", "created_at") == F.col("question")) & (F.col("sku") == F.col("answered")), "left"
    )
    same = F.lit(True)
    for name in storage.VALUE_COLUMNS:
        same &= F.col(name).eqNullSafe(F.col(f"new_{name}"))
    status = F.when(F.col("answered").isNull(), "missing").when(same, "same").otherwise("different")
    return joined.select(
        "id", "sku", "stats_date", status.alias("status"), F.col("optimal_pressure").alias("stored_pressure"),
        "recomputed_pressure", F.col("expected_profit").alias("stored_profit"), "recomputed_profit",
    )
