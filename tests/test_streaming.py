"""Streaming jobs end equal to the batch jobs, whatever the batches and with a restart."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from adoptima import jobs
from adoptima.plans import extract, reports
from adoptima.sources.schemas import TABLE_SCHEMAS
from adoptima.sources.tables import read_table
from adoptima.streaming import jobs as streaming
from adoptima.streaming.tables import fold_in, read_kept


def _chunks(df, folder, name, parts, seed):
    """Write ``df`` shuffled into ``parts`` files named ``<name>.parquet.<i>``; return their paths."""
    shuffled = df.withColumn("__chunk", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}.parquet.{i}"
        shuffled.filter(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ad_stream_with_restart_equals_batch(spark, workdir, sf0001):
    ads = read_table(spark, sf0001, "ad_stats")
    staging = f"{workdir}/stream-src-{uuid.uuid4().hex[:8]}"
    landing = f"{workdir}/stream-in-{uuid.uuid4().hex[:8]}"
    chunk_paths = _chunks(ads, staging, "ad_stats", 4, seed=3)
    paths = streaming.StreamPaths(f"{workdir}/streams/{uuid.uuid4().hex[:8]}")
    # First two chunks land, the job runs and stops; then the rest land and it restarts.
    for i, path in enumerate(chunk_paths[:2]):
        spark.read.parquet(path).write.parquet(f"{landing}/ad_stats.parquet.{i}")
    streaming.keep_latest_ad_loads(spark, landing, "ad_stats.parquet*", paths, max_files=1)
    partial = streaming.kept_advertising(spark, paths).count()
    for i, path in enumerate(chunk_paths[2:], start=2):
        spark.read.parquet(path).write.parquet(f"{landing}/ad_stats.parquet.{i}")
    streaming.keep_latest_ad_loads(spark, landing, "ad_stats.parquet*", paths, max_files=1)

    assert 0 < partial <= extract.extract_advertising(ads).count()
    _same(streaming.kept_advertising(spark, paths), extract.extract_advertising(ads))
    _same(streaming.kept_ad_spend_daily(spark, paths), reports.ad_spend_daily(ads))


def test_sales_stream_with_restart_late_reload_and_changed_register(spark, workdir, sf0001):
    sales = read_table(spark, sf0001, "sales_funnel")
    sellers = read_table(spark, sf0001, "sellers")
    staging = f"{workdir}/stream-src-{uuid.uuid4().hex[:8]}"
    landing = f"{workdir}/stream-in-{uuid.uuid4().hex[:8]}"
    paths = streaming.StreamPaths(f"{workdir}/streams/{uuid.uuid4().hex[:8]}")
    for i, path in enumerate(_chunks(sales, staging, "sales_funnel", 2, seed=5)):
        spark.read.parquet(path).write.parquet(f"{landing}/sales_funnel.parquet.{i}")
        streaming.keep_clean_sales(spark, landing, "sales_funnel.parquet*", sellers, paths)
    expected = extract.extract_sales(sales, sellers)
    _same(streaming.kept_sales(spark, paths, sellers), expected)
    _same(streaming.kept_funnel_daily(spark, paths, sellers), reports.funnel_daily(expected))

    # A reload of the oldest day arrives last, with a better position.
    oldest = expected.orderBy("stats_date", "id").first()
    reload = sales.filter(F.col("id") == oldest["id"]).withColumns(
        {"id": F.lit(10**15), "position_category": F.lit(0.5).cast("decimal(10,4)"), "hits_tocart": F.lit(999_999).cast("long")}
    )
    reload.write.parquet(f"{landing}/sales_funnel.parquet.9")
    streaming.keep_clean_sales(spark, landing, "sales_funnel.parquet*", sellers, paths)
    # The register changes without any new sales row.
    renamed = sellers.withColumn("project_index", F.lit("moved"))
    expected = extract.extract_sales(sales.unionByName(reload), renamed)
    assert expected.filter("id = 1000000000000000").count() == 1
    _same(streaming.kept_sales(spark, paths, renamed), expected)
    _same(streaming.kept_funnel_daily(spark, paths, renamed), reports.funnel_daily(expected))


def test_a_batch_reads_only_the_stored_days_that_it_touches(spark, workdir, sf0001):
    path = f"{workdir}/kept-{uuid.uuid4().hex[:8]}"
    ads = read_table(spark, sf0001, "ad_stats")
    days = fold_in(ads, path, "date_period", extract.latest_valid_ad_loads, f"{workdir}/staging")
    assert len(days) > 2
    plan = read_kept(spark, path, ads.schema, "date_period", days[:2])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert spark.read.parquet(path).filter(F.col("date_period").isin(days[:2])).inputFiles()


def test_refresh_changes_only_products_whose_rows_arrived(spark, workdir, sf0001):
    folder = f"{workdir}/refresh-{uuid.uuid4().hex[:8]}"
    for name in TABLE_SCHEMAS:
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    before = {(r["stats_date"], r["sku"]): r for r in jobs.stream_recommendation_refresh(spark, folder).collect()}

    sales = read_table(spark, folder, "sales_funnel")
    last = extract.best_sales_rows(sales).orderBy(F.desc("date_period"), "sku").first()
    newer = sales.filter(F.col("id") == last["id"]).withColumns(
        {"id": F.lit(10**15), "date_period": F.date_add("date_period", 1)}
    )
    newer.write.parquet(f"{folder}/sales_funnel.parquet.1")
    after = {(r["stats_date"], r["sku"]): r for r in jobs.stream_recommendation_refresh(spark, folder).collect()}
    added = (last["date_period"] + dt.timedelta(days=1), last["sku"])
    assert set(after) - set(before) == {added}
    assert {key: row for key, row in after.items() if key != added} == before


def test_first_batch_is_picked_and_stored_once(spark, workdir, sf0001):
    picks = []

    def pick(rows):
        picks.append(rows)
        return extract.best_sales_rows(rows)

    sales, root = read_table(spark, sf0001, "sales_funnel"), f"{workdir}/kept-{uuid.uuid4().hex[:8]}"
    for expected in (1, 3):
        fold_in(sales, f"{root}/kept", "date_period", pick, f"{root}/staging")
        assert len(picks) == expected
        _same(read_kept(spark, f"{root}/kept", sales.schema), extract.best_sales_rows(sales))
