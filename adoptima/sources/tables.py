"""Reading the source tables.

Every source is read with its declared schema, so later plans can rely on
the types.
Seller restriction and the as-of cutoff are plain filters that Catalyst
pushes into the Parquet scan (``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.sources.schemas import LOAD_TIME_COLUMN, TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, landed: bool = False) -> DataFrame:
    """Read one table with its declared schema, in declared order.

    ``landed`` adds files that later loads put beside it, named like the table
    with more letters behind.

    The schema is given to the reader, so no file footer is inspected while
    planning; Parquet columns are read as the declared types.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name) + "*" * landed)


def read_seller_slice(
    spark: SparkSession, source_dir: str, name: str, seller: str
) -> DataFrame:
    """Rows of one source whose ``customer_key`` equals ``seller`` exactly.

    The seller is bound as a named SQL parameter, never spliced into the text.
    """
    view = f"adoptima_slice_{name}"
    read_table(spark, source_dir, name).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT * FROM {view} WHERE customer_key = :seller", args={"seller": seller}
    )


def read_query(spark: SparkSession, source_dir: str, query: str, values: Mapping[str, object] | None = None) -> DataFrame:
    """Run a caller's query over the source tables, which it calls by their names.

    ``values`` are bound to the query's ``:names`` with their types, never
    spliced into its text. A name without a value is an error.
    """
    for name in TABLE_SCHEMAS:
        if re.search(rf"\b{name}\b", query, re.IGNORECASE):
            read_table(spark, source_dir, name).createOrReplaceTempView(name)
    return spark.sql(query, args=dict(values or {}))


@dataclass(frozen=True)
class Sources:
    """The seven source DataFrames of one run."""

    categories: DataFrame
    sellers: DataFrame
    products: DataFrame
    ad_stats: DataFrame
    prices: DataFrame
    costs: DataFrame
    sales_funnel: DataFrame

    def map(self, fn) -> Sources:
        return Sources(**{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})

    def for_seller(self, seller: str) -> Sources:
        """Restrict every source except the category tree to one seller."""
        return self.map(
            lambda name, df: df
            if name == "categories"
            else df.filter(F.col("customer_key") == F.lit(seller))
        )

    def without_seller(self, seller: str) -> Sources:
        """Leave one seller out of every source except the category tree."""
        return self.map(
            lambda name, df: df if name == "categories" else df.filter(~F.col("customer_key").eqNullSafe(F.lit(seller)))
        )

    def as_of(self, cutoff: dt.datetime) -> Sources:
        """Keep only loaded rows a run at ``cutoff`` could have seen.

        The cutoff is wall-clock time like the load times; no time zone shifts it.
        """
        stamp = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        return self.map(
            lambda name, df: df.filter(F.col(LOAD_TIME_COLUMN[name]) <= stamp)
            if name in LOAD_TIME_COLUMN
            else df
        )


def load_sources(spark: SparkSession, source_dir: str, landed: bool = False) -> Sources:
    return Sources(
        **{
            name: read_table(spark, source_dir, name, landed)
            for name in (
                "categories", "sellers", "products", "ad_stats", "prices", "costs", "sales_funnel",
            )
        }
    )
