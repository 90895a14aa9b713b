"""Writing frames: table writes, CSV stage checkpoints and partitioned exports.

All writes go through Spark's file commit protocol, so a folder is complete
once its ``_SUCCESS`` marker exists; readers and restarts rely on that.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = ("append", "overwrite", "errorifexists")

# Options that make a headed CSV round-trip exactly with a declared schema:
# no trimming of text, nulls as empty fields, empty text as a quoted "",
# and microsecond timestamps.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "quote": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
_CSV_WRITE = {**_CSV_OPTIONS, "emptyValue": '""'}
# On read, a quoted "" comes back as this marker (an unquoted empty field is
# null) and is then turned back into the empty string.
_EMPTY_MARKER = "\u0001"
_CSV_READ = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARKER, "multiLine": "true", "mode": "FAILFAST"}


def write_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None) -> None:
    """Write ``df`` to the catalog table ``name`` in ``append``, ``overwrite`` or ``errorifexists`` mode.

    With ``path`` the table is external and stored there as Parquet;
    ``errorifexists`` raises when the table already exists and leaves it as is.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def run_folder_name(run_id: str) -> str:
    """A run id made safe for a folder: each run of other characters becomes one '_'."""
    return re.sub(r"[^a-zA-Z0-9_.\-]+", "_", run_id)


def write_csv_checkpoint(df: DataFrame, path: str) -> None:
    """Save a stage as headed CSV files under ``path`` (replacing an earlier attempt)."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv_checkpoint(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV checkpoint back with the stage's declared schema."""
    raw = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def on_file_system(spark: SparkSession, path: str):
    """The (Hadoop-compatible) file system that holds ``path``, and the path on it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = on_file_system(spark, path)
    return bool(files.exists(found))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling step has just written and no longer needs."""
    files, found = on_file_system(spark, path)
    files.delete(found, True)


def checkpoint_complete(spark: SparkSession, path: str) -> bool:
    """Whether a finished write (with its ``_SUCCESS`` marker) exists at ``path``."""
    return path_exists(spark, path + "/_SUCCESS")


def export_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` as Parquet with one subfolder per value, replacing earlier contents.

    Rows are gathered by value first, so a value has few files; Spark splits
    values that hold a large share of the rows.
    """
    df.hint("rebalance", partition_column).write.mode("overwrite").partitionBy(partition_column).parquet(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: cuts lineage, survives lost executors."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
