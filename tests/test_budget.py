"""Budget allocation against trying every required return, on made-up products."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adoptima.plans import budget, forecast

GRID = range(0, 101, 4)
SELLERS = {"A": 1, "B": 7, "C": 40}


@pytest.fixture(scope="module")
def latest(spark):
    rng = random.Random(7)
    rows = [
        (seller, 1000 * len(seller) + i, "2026-03-01", rng.uniform(1, 120), float(rng.randrange(0, 30)), rng.uniform(0, 9000),
         rng.uniform(0, 0.2), rng.uniform(0, 1), 0.0 if i % 9 == 4 else rng.uniform(50, 900), rng.uniform(0, 300), 0.9, 0.5)
        for seller, n in SELLERS.items() for i in range(n)
    ]
    names = (
        "customer_key string, sku long, stats_date string, search_and_catalog_position_yesterday double, advertising_pressure_yesterday double, "
        "impressions_yesterday double, cr1 double, cr2 double, product_price double, unit_cost_price double, redemption_prct double, "
        "base_fixed_cost_per_unit double"
    )
    return spark.createDataFrame(rows, names).withColumn("stats_date", F.to_date("stats_date"))


def scenarios(latest) -> dict:
    """(seller, SKU) to (pressure, profit, spend) of every candidate."""
    rows = forecast.add_profit(forecast.add_forecasts(forecast.expand_scenarios(latest, GRID)))
    found = defaultdict(list)
    for r in rows.collect():
        spend = r["expected_orders"] * r["product_price"] * 0.9 * r["candidate_pressure"] / 100
        found[r["customer_key"], r["sku"]].append((r["candidate_pressure"], r["expected_profit"], spend))
    return found


def taken(candidates: list, required: float) -> tuple:
    return min(candidates, key=lambda c: (-(c[1] - required * c[2]), c[2], c[0]))


@pytest.mark.parametrize("share", [1.0, 0.5, 0.03])
def test_smallest_return_within_budget(latest, share):
    found = {(r["customer_key"], r["sku"]): r for r in budget.allocate_budget(latest, share, grid=GRID).collect()}
    tried = scenarios(latest)
    assert set(found) == set(tried)
    for seller in SELLERS:
        own = {key: value for key, value in tried.items() if key[0] == seller}
        limit = share * sum(min(c, key=lambda c: (-c[1], c[0]))[2] for c in own.values())
        returns = {0.0} | {
            (b[1] - a[1]) / (b[2] - a[2]) for c in own.values() for a in c for b in c if b[2] > a[2] and b[1] > a[1]
        }
        # A hair more than each return, so that rounding doesn't decide which side of it a product is on.
        least = min(r for r in returns if sum(taken(c, r * (1 + 1e-9))[2] for c in own.values()) <= limit * (1 + 1e-9))
        rows = [found[key] for key in own]
        assert {round(r["required_return"], 6) for r in rows} == {round(least, 6)}
        assert sum(r["expected_spend"] for r in rows) <= limit * (1 + 1e-9)
        for key, candidates in own.items():
            pressure, profit, spend = taken(candidates, least * (1 + 1e-9))
            row = found[key]
            assert (row["optimal_pressure"], row["expected_profit"], row["expected_spend"]) == (pressure, pytest.approx(profit), pytest.approx(spend))


def test_whole_budget_gives_the_best_pressures_and_empty_rows_none(latest):
    best = forecast.pick_best(forecast.add_profit(forecast.add_forecasts(forecast.expand_scenarios(latest, GRID))))
    expected = {(r["customer_key"], r["sku"]): r["candidate_pressure"] for r in best.collect()}
    rows = budget.allocate_budget(latest, 1.0, grid=GRID).collect()
    assert {(r["customer_key"], r["sku"]): r["optimal_pressure"] for r in rows} == expected
    assert budget.allocate_budget(latest.limit(0)).collect() == []
