"""Constraint checks: the NOT NULL, primary-key and unique rules of the tables.

Parquet does not enforce the declared rules, so they are counted: one pass
per table for every not-null rule (a single aggregate of null counts), and
one grouped count per key rule. Only small aggregated rows reach the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.sources.schemas import NULLABLE, PRIMARY_KEYS, TABLE_SCHEMAS, UNIQUE_KEYS

RESULT_SCHEMA = "table_name string, rule string, columns string, violations bigint"


def _not_null_rows(name: str, df: DataFrame) -> DataFrame:
    checked = [c for c in TABLE_SCHEMAS[name].fieldNames() if c not in NULLABLE.get(name, ())]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
    pairs = ", ".join(f"'{c}', `{c}`" for c in checked)
    return counts.selectExpr(f"stack({len(checked)}, {pairs}) as (columns, violations)").select(
        F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), "columns",
        F.col("violations").cast("long"),
    )


def _key_rows(name: str, df: DataFrame, rule: str, key: tuple[str, ...]) -> DataFrame:
    any_null = None
    for c in key:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.max(any_null).alias("__null"))
    bad = F.when(F.col("__null") | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
    return grouped.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(",".join(key)).alias("columns"), F.col("violations").cast("long"),
    )


def check_constraints(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every declared rule, one row per (table, rule, columns), zeros included."""
    parts = []
    for name, df in tables.items():
        parts.append(_not_null_rows(name, df))
        if name in PRIMARY_KEYS:
            parts.append(_key_rows(name, df, "primary_key", PRIMARY_KEYS[name]))
        if name in UNIQUE_KEYS:
            parts.append(_key_rows(name, df, "unique", UNIQUE_KEYS[name]))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
