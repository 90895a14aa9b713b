"""Profit and the choice of the best pressure (values are made up)."""

from __future__ import annotations

import pytest
from frames import day

from adoptima.plans import forecast
from adoptima.params import DEFAULT_PARAMS

SCHEMA = (
    "customer_key string, sku bigint, stats_date date, offer_id string, "
    "advertising_pressure_today double, candidate_pressure int, expected_orders double, "
    "product_price double, redemption_prct double, unit_cost_price double, unit_margin double, "
    "base_fixed_cost_per_unit double"
)


def profit(spark, redemption=1.0, cost=40.0, margin=60.0, orders=10.0, pressure=10):
    row = ("S1", 1, day("2026-01-01"), "A-1", 15.0, pressure, orders, 100.0, redemption, cost, margin, 1.0)
    df = spark.createDataFrame([row], SCHEMA)
    return forecast.add_profit(df, DEFAULT_PARAMS).first()["expected_profit"]


def test_worked_profit(spark):
    assert profit(spark) == pytest.approx(490)


@pytest.mark.parametrize("redemption", [0.0, None])
def test_zero_or_missing_redemption_means_full(spark, redemption):
    assert profit(spark, redemption=redemption) == pytest.approx(490)


def test_cost_fallback_to_margin(spark):
    assert profit(spark, cost=0.0, margin=50.0) == pytest.approx(390)
    assert profit(spark, cost=-3.0, margin=50.0) == pytest.approx(390)


def test_ad_cost_applies_to_redeemed_revenue_unit_cost_to_all_orders(spark):
    assert profit(spark, redemption=0.5) == pytest.approx(40)


CHOICE_SCHEMA = (
    "customer_key string, stats_date date, sku bigint, offer_id string, "
    "advertising_pressure_today double, candidate_pressure int, expected_position double, "
    "expected_impressions double, expected_cr1 double, expected_cr2 double, "
    "expected_orders double, expected_profit double"
)


def test_higher_profit_wins_and_columns_are_renamed(spark):
    rows = [
        ("S3", day("2026-04-09"), 88, "MUG", 6.0, p, 41.0 - p, 300.0 + p, 0.04, 0.5, 6.1 + p, profit_value)
        for p, profit_value in [(3, 12.5), (8, 31.0), (12, 30.9)]
    ]
    best = forecast.best_pressure(spark.createDataFrame(rows, CHOICE_SCHEMA)).first().asDict()
    assert best == {
        "customer_key": "S3", "stats_date": day("2026-04-09"), "sku": 88, "offer_id": "MUG", "current_pressure": 6.0,
        "optimal_pressure": 8, "expected_position": 33.0, "expected_impressions": 308.0, "expected_cr1": 0.04,
        "expected_cr2": 0.5, "expected_orders": 14.1, "expected_profit": 31.0,
    }


def test_ties_go_to_the_lower_pressure_and_nan_sorts_last(spark):
    rows = [
        ("S1", day("2026-01-01"), 1, "A-1", 15.0, p, 1.0, 1.0, 0.1, 0.1, 1.0, profit_value)
        for p, profit_value in [(20, -5.0), (10, -5.0), (0, float("nan"))]
    ]
    df = spark.createDataFrame(rows, CHOICE_SCHEMA)
    df = df.withColumn("expected_profit", forecast.nan_to_null(df["expected_profit"]))
    assert forecast.best_pressure(df).first()["optimal_pressure"] == 10
