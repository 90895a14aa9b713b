"""Plan shape of the default job: no Python, no Cartesian product, no shuffle by seller alone."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from adoptima.operators.joins import join_dimension
from adoptima.plans import backfill, features, forecast, pipeline, variants
from adoptima.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_default_job_runs_without_python_or_cartesian_products(no_broadcast, sf0001):
    stages = pipeline.build_stages(load_sources(no_broadcast, sf0001))
    plan = _plan(stages["best_pressure"])
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_history_features_share_one_window_operator(no_broadcast, sf0001):
    stages = pipeline.build_stages(load_sources(no_broadcast, sf0001))
    plan = _plan(pipeline.public_view("history_features", stages["history_features"]))
    range_windows = [line for line in plan.splitlines() if "Window [" in line and "RangeFrame" in line]
    assert len(range_windows) == 1


def _assert_scenarios_not_sorted(best):
    """Between the tried candidates, which a join adds, and the pick there is no sort."""
    above, found, _ = _plan(best).partition("Join")
    assert found and "Sort [" not in above and "Generate" not in above


def test_best_pressure_never_sorts_scenarios(no_broadcast, sf0001):
    stages = pipeline.build_stages(load_sources(no_broadcast, sf0001))
    _assert_scenarios_not_sorted(stages["best_pressure"])
    _assert_scenarios_not_sorted(backfill.backfill_best(stages["history_features"]))


def test_price_choice_never_sorts_combinations(no_broadcast, sf0001):
    latest = forecast.latest_rows(pipeline.build_stages(load_sources(no_broadcast, sf0001))["history_features"])
    _assert_scenarios_not_sorted(variants.best_price_and_pressure(latest))


def test_tasks_grow_with_the_sales_rows(no_broadcast, sf0001, monkeypatch):
    sources = load_sources(no_broadcast, sf0001)
    expected = sorted(pipeline.build_stages(sources)["best_pressure"].collect())
    rows = sources.sales_funnel.count()
    monkeypatch.setattr(features, "ROWS_PER_TASK", rows // 9)
    monkeypatch.setattr(features, "FEW_ROWS", rows)
    best = pipeline.build_stages(sources.for_seller("SL4410327"))["best_pressure"]
    assert best.rdd.getNumPartitions() == 9
    assert sorted(pipeline.build_stages(sources)["best_pressure"].collect()) == expected


def _subtree(lines, index):
    """The lines of the plan node at ``index`` and everything below it."""
    depth = len(lines[index]) - len(lines[index].lstrip(" :+-*"))
    out = [lines[index]]
    for line in lines[index + 1:]:
        if len(line) - len(line.lstrip(" :+-*")) <= depth:
            break
        out.append(line)
    return out


def test_no_exchange_partitions_fact_rows_by_seller_alone(no_broadcast, sf0001):
    stages = pipeline.build_stages(load_sources(no_broadcast, sf0001))
    lines = _plan(stages["best_pressure"]).splitlines()
    checked = 0
    for i, line in enumerate(lines):
        match = re.search(r"Exchange hashpartitioning\(([^)]*)\)", line)
        if not match:
            continue
        checked += 1
        columns = [k.strip().split("#")[0] for k in match.group(1).split(",")[:-1]]
        if columns == ["customer_key"]:
            below = "\n".join(_subtree(lines, i))
            for fact in ("sales_funnel", "ad_stats", "prices", "costs", "products"):
                assert f"{fact}.parquet" not in below, line
    assert checked


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    sources = load_sources(spark, sf0001).for_seller("SL4410327")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        pipeline.build_stages(sources)["best_pressure"].explain("formatted")
    text = buffer.getvalue()
    block = text[text.index("sales_funnel.parquet"):]
    block = block[: block.index("ReadSchema")] + block[block.index("ReadSchema"):].split("\n")[0]
    assert "EqualTo(customer_key,SL4410327)" in block
    assert "GreaterThan(ordered_units,0)" in block
    # Only the columns the decision reads are scanned (no unused visitor counters).
    assert "session_view_search" not in block and "conv_tocart_pdp" not in block


def test_decision_never_reads_titles(spark, sf0001):
    plan = _plan(pipeline.build_stages(load_sources(spark, sf0001))["best_pressure"])
    scans = [set(re.findall(r"(\w+)#", scan)) for scan in re.findall(r"FileScan parquet \[([^]]*)\]", plan)]
    sales = [columns for columns in scans if "position_category" in columns]
    assert sales and not any(columns & {"name", "company_name"} for columns in sales)


def test_hot_key_is_spread_and_no_row_is_lost(no_broadcast):
    facts = no_broadcast.range(3000).selectExpr("id", "if(id % 3 = 0, id, 7) AS seller")
    names = no_broadcast.range(2000).selectExpr("id AS seller", "id * 10 AS code")
    joined = join_dimension(facts, names, ["seller"], ["id"])
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert {(r["id"], r["code"]) for r in rows} == {
        (i, None if i % 3 == 0 and i >= 2000 else 10 * (i if i % 3 == 0 else 7)) for i in range(3000)
    }
    assert len(rows) == 3000
    assert len({r["task"] for r in rows if r["seller"] == 7}) > 1
