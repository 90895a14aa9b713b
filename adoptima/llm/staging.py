"""Cutting a plan at a table that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptima.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    The rows then survive the loss of an executor and are computed once,
    however often they are read. The folder is ``spark.checkpoint.dir``.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions for an exchange whose rows must stay where their key puts them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
