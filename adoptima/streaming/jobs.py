"""Streaming jobs that keep the cleaned tables and daily totals current.

* Advertising: per (seller, SKU, day) the table keeps the winning valid load
  (latest load, then the smaller spend, then the smaller revenue), however late
  it arrives. Spend totals of the days touched are worked out anew from the
  kept rows, so a restated load's old figures leave them.
* Sales: the same with the raw lowest-position row per SKU-day and the daily
  funnel totals. Project codes are joined when the table is read, so they are
  always those of the seller register as it stands.
* Recommendations: every micro-batch names the products whose data just
  arrived; see :mod:`adoptima.streaming.refresh`.

The checkpoint folder holds source offsets only; the kept table is the state.
A stopped job restarts without losing or double-counting rows, and lateness
never drops one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adoptima.plans import extract, reports
from adoptima.sources.schemas import AD_STATS, SALES_FUNNEL
from adoptima.sources.tables import read_table
from adoptima.streaming.tables import fold_in, read_kept, replace_days


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its tables and its progress."""

    root: str

    @property
    def kept(self) -> str:
        return f"{self.root}/kept"

    @property
    def totals(self) -> str:
        return f"{self.root}/daily_totals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``pattern`` in ``folder``, as they appear."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Advertising
# ---------------------------------------------------------------------------


def keep_latest_ad_loads(
    spark: SparkSession, folder: str, pattern: str, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Run the advertising stream until the files present now are processed."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = fold_in(batch, paths.kept, "date_period", extract.latest_valid_ad_loads, paths.staging)
        if days:
            kept = read_kept(spark, paths.kept, AD_STATS, "date_period", days)
            replace_days(reports.daily_spend(kept), paths.totals, "date_period")

    run_available(file_stream(spark, folder, pattern, AD_STATS, max_files), handle, paths.checkpoint)


def kept_advertising(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return extract.advertising_columns(read_kept(spark, paths.kept, AD_STATS))


def kept_ad_spend_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    template = reports.daily_spend(spark.createDataFrame([], AD_STATS))
    return read_kept(spark, paths.totals, template.schema)


# ---------------------------------------------------------------------------
# Sales
# ---------------------------------------------------------------------------


def keep_clean_sales(
    spark: SparkSession, folder: str, pattern: str, sellers: DataFrame, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Run the sales stream until the files present now are processed."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = fold_in(batch, paths.kept, "date_period", extract.best_sales_rows, paths.staging)
        if days:
            kept = read_kept(spark, paths.kept, SALES_FUNNEL, "date_period", days)
            replace_days(reports.funnel_daily(extract.project_sales(kept, sellers)), paths.totals, "stats_date")

    run_available(file_stream(spark, folder, pattern, SALES_FUNNEL, max_files), handle, paths.checkpoint)


def kept_sales(spark: SparkSession, paths: StreamPaths, sellers: DataFrame) -> DataFrame:
    return extract.project_sales(read_kept(spark, paths.kept, SALES_FUNNEL), sellers)


def kept_funnel_daily(spark: SparkSession, paths: StreamPaths, sellers: DataFrame) -> DataFrame:
    template = reports.funnel_daily(extract.project_sales(spark.createDataFrame([], SALES_FUNNEL), sellers))
    return read_kept(spark, paths.totals, template.schema)


def sellers_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sellers")
