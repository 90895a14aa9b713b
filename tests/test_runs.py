"""Whole runs: resume after a stop, idempotent reruns, untouched rows of other sellers."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from adoptima import jobs
from adoptima.plans import learning, pipeline
from adoptima.sources.sinks import checkpoint_complete, run_folder_name
from adoptima.sources.tables import load_sources, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_job_writes_to_the_named_table_and_a_rerun_changes_nothing(spark, workdir, sf0001, caplog):
    name = f"named_{uuid.uuid4().hex[:8]}"
    with caplog.at_level("INFO", logger="adoptima.plans.runs"):
        best = jobs.optimal_pressure(spark, sf0001, result_table=name).count()
    assert f"best_pressure: {best} rows" in caplog.text
    once = _rows(spark.table(name))
    jobs.optimal_pressure(spark, sf0001, result_table=name)
    assert _rows(spark.table(name)) == once


def test_cutoff_is_wall_clock_time_in_any_time_zone(spark, sf0001, monkeypatch):
    loads = read_table(spark, sf0001, "sales_funnel").select("date_load").distinct().orderBy("date_load")
    cutoff = loads.collect()[loads.count() // 2]["date_load"]
    wanted = read_table(spark, sf0001, "sales_funnel").filter(f"date_load <= timestamp_ntz'{cutoff}'").count()
    for zone in ("Europe/Moscow", "America/Los_Angeles"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            assert load_sources(spark, sf0001).as_of(cutoff).sales_funnel.count() == wanted
        finally:
            monkeypatch.undo()
            time.tzset()


def _values(df, *keys):
    """Rows by key, without the ids and times that depend on the order of writes."""
    names = [c for c in df.columns if c not in {"id", "created_at", "expected_impressions"}]
    rows = df.select(*names).collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_stored_coefficients_do_not_change_when_later_rows_arrive(spark, workdir, sf0001):
    name = f"models_{uuid.uuid4().hex[:8]}"
    history = pipeline.build_stages(load_sources(spark, sf0001))["history_features"]
    april, june = dt.date(2026, 4, 1), dt.date(2026, 6, 1)
    learning.store_models(history.filter(F.col("stats_date") < F.lit(april)), name, [april])
    before = spark.table(name).collect()
    learning.store_models(history, name, [april, june])
    after = spark.table(name).collect()
    assert before and sorted(map(str, before)) == sorted(str(r) for r in after if r["model_date"] == april)
    assert {r["model_date"] for r in after} == {april, june}
