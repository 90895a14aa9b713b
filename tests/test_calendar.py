"""Calendar lags and trailing means (values are made up for the test)."""

from __future__ import annotations

import pytest
from frames import day
from pyspark.sql import functions as F

from adoptima.operators.calendar import calendar_lag, trailing_mean
from adoptima.plans.features import history_features

HISTORY_SCHEMA = (
    "customer_key string, sku bigint, stats_date date, cr1 double, cr2 double, "
    "advertising_budget_today double, advertising_pressure_today double, "
    "search_and_catalog_impressions double, search_and_catalog_position double, added_to_cart_total double"
)


def _history(spark, rows):
    def f(v):
        return None if v is None else float(v)

    full = [("S1", 1, day(d), *[f(v) for v in values]) for d, *values in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def _by_date(df):
    return {r["stats_date"].isoformat(): r for r in df.collect()}


def test_lag_uses_exact_calendar_days_and_falls_back_to_today(spark):
    out = _by_date(history_features(_history(spark, [
        ("2026-03-05", 0.031, 0.52, 0.04, 4, 710, 33, 22),
        ("2026-03-08", 0.047, 0.61, 0.07, 7, 655, 41, 31),
        ("2026-03-10", 0.058, 0.44, 0.02, 2, 980, 29, 57),
        ("2026-03-19", 0.012, 0.39, 0.09, 9, 120, 77, 3),
    ])))
    # No day follows its predecessor directly, so every "yesterday" is the day's own value.
    assert [out[d]["impressions_yesterday"] for d in sorted(out)] == [710, 655, 980, 120]
    # Two days before March 10 there is a row, three days before March 8 none of the lags looks.
    assert out["2026-03-10"]["cr1_m2"] == pytest.approx(0.047) and out["2026-03-08"]["cr1_m2"] == pytest.approx(0.047)
    # March 19 reaches back 9, 11 and 14 days.
    last = out["2026-03-19"]
    assert [last[f"cr2_m{n}"] for n in (9, 10, 11, 13, 14)] == pytest.approx([0.44, 0.39, 0.61, 0.39, 0.52])


def test_trailing_mean_excludes_today(spark):
    out = _by_date(history_features(_history(spark, [
        ("2026-05-11", 0.08, 0.71, 0, 0, 1, 1, 1),
        ("2026-05-14", 0.02, 0.13, 0, 0, 1, 1, 1),
        ("2026-05-16", 0.05, 0.90, 0, 0, 1, 1, 1),
        ("2026-05-17", 0.60, 0.27, 0, 0, 1, 1, 1),
    ])))
    # May 12 to 16 hold two of the rows; May 11 is outside.
    assert out["2026-05-17"]["cr1_avg5"] == pytest.approx(0.035)
    assert out["2026-05-17"]["cr2_avg15"] == pytest.approx(0.58)
    assert out["2026-05-11"]["cr2_avg5"] == pytest.approx(0.71)


def test_null_on_the_lag_day_falls_back_to_today(spark):
    rows = _history(spark, [
        ("2026-01-01", None, 0.30, 0.1, 10, 100, 90, 10),
        ("2026-01-02", 0.25, 0.35, 0.2, 20, 200, 80, 20),
    ])
    out = _by_date(history_features(rows))
    assert out["2026-01-02"]["cr1_yesterday"] == pytest.approx(0.25)


def test_thirty_day_mean_covers_d30_to_d1_only(spark):
    rows = _history(spark, [
        ("2026-01-01", 0.90, 0.3, 0, 0, 1, 1, 1),   # d-31: outside the window
        ("2026-01-02", 0.20, 0.3, 0, 0, 1, 1, 1),   # d-30
        ("2026-01-31", 0.40, 0.3, 0, 0, 1, 1, 1),   # d-1
        ("2026-02-01", 0.70, 0.3, 0, 0, 1, 1, 1),   # d
    ])
    out = _by_date(history_features(rows))
    assert out["2026-02-01"]["cr1_avg30"] == pytest.approx(0.3)


def test_general_lag_and_mean_ignore_input_order(spark):
    rows = [("S1", 1, day("2026-01-01"), 5.0), ("S1", 1, day("2026-01-08"), 7.0),
            ("S1", 1, day("2026-01-09"), None), ("S1", 1, day("2026-01-10"), 9.0),
            ("S2", 1, day("2026-01-08"), 3.0)]
    df = spark.createDataFrame(rows, "customer_key string, sku bigint, stats_date date, units_ordered double")
    for frame in (df, df.orderBy(F.rand(7)).repartition(3)):
        lag = {(r["customer_key"], r["stats_date"].isoformat()): r["units_ordered_lag7"] for r in
               calendar_lag(frame, ["customer_key", "sku"], "stats_date", "units_ordered", 7).collect()}
        assert lag[("S1", "2026-01-08")] == 5.0
        assert lag[("S1", "2026-01-10")] == 9.0  # no row on Jan 3: own value
        assert lag[("S2", "2026-01-08")] == 3.0  # another seller's rows never mix in
        assert lag[("S1", "2026-01-09")] is None  # own value, itself missing
        mean = {(r["customer_key"], r["stats_date"].isoformat()): r["units_ordered_avg7"] for r in
                trailing_mean(frame, ["customer_key", "sku"], "stats_date", "units_ordered", 7).collect()}
        assert mean[("S1", "2026-01-08")] == pytest.approx(5.0)  # Jan 1 is exactly d-7
        assert mean[("S1", "2026-01-10")] == pytest.approx(7.0)  # Jan 3..9: only 7.0 present
        assert mean[("S1", "2026-01-01")] == pytest.approx(5.0)  # empty window: own value
