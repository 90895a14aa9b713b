"""Tables kept current by streaming jobs.

A kept table is Parquet partitioned by a date column, and it is the job's only
state: a micro-batch is folded into the stored rows of the dates that it
touches, and just those dates are written anew. Other dates are not even
listed, and nothing grows in the executors' memory. Folding the same rows in
twice gives the same table, so a micro-batch that is repeated after a failure
does no harm.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptima.sources.sinks import delete_folder, path_exists, stage_table


def read_kept(
    spark: SparkSession, path: str, schema: T.StructType, date_column: str | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """The kept table at ``path``, or its rows of ``days`` only (empty before the first batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    kept = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return kept if days is None else kept.filter(F.col(date_column).isin(days))


def replace_days(rows: DataFrame, path: str, date_column: str) -> None:
    """Write ``rows`` over the stored rows of their dates; other dates stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(date_column).parquet(path)


def fold_in(
    arrived: DataFrame, path: str, date_column: str, pick: Callable[[DataFrame], DataFrame], staging_root: str
) -> list[dt.date]:
    """Fold rows into the kept table and return the dates touched.

    ``pick`` chooses the rows to keep from any set of rows, so picking from the
    stored winners and the new rows gives the winners of all rows ever seen.
    """
    spark, schema = arrived.sparkSession, arrived.schema
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    fresh = stage_table(pick(arrived), f"{staging}/fresh")
    # At most the days of the calendar.
    days = [row[0] for row in fresh.select(date_column).distinct().collect()]
    if days:
        merged = fresh
        if path_exists(spark, path):
            current = read_kept(spark, path, schema, date_column, days)
            merged = stage_table(pick(current.unionByName(fresh)), f"{staging}/merged")
        replace_days(merged.hint("rebalance", date_column), path, date_column)
    delete_folder(spark, staging)
    return days
