"""Real redemption, what followed recommendations, callers' queries and the plugged-in impressions model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adoptima import jobs
from adoptima.plans import forecast, learning, outcomes, pipeline
from adoptima.sources.schemas import SETTLEMENTS
from adoptima.sources.tables import load_sources, read_table


def test_paid_share_of_product_then_seller_then_default(spark):
    kind = "customer_key string, sku long, outcome string, amount decimal(18,4)"
    notices = [
        ("A", 1, " Redeemed ", 30), ("A", 1, "returned", 10), ("A", 1, None, 500), ("A", 2, "cancelled", 60),
        ("B", 5, "redeemed", 0), ("A", 9, "pending", 70),
    ]
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("B", 5), ("C", 1)], "customer_key string, sku long")
    table = spark.createDataFrame([], kind).union(spark.createDataFrame(notices, "a string, b long, c string, d int"))
    found = {(r["customer_key"], r["sku"]): r["redemption"] for r in outcomes.with_real_redemption(rows, table).collect()}
    assert found == {("A", 1): 0.75, ("A", 2): 0.0, ("A", 3): 0.3, ("B", 5): 0.9, ("C", 1): 0.9}


def test_without_notices_the_choice_is_the_usual_one(spark, sf0001):
    latest = forecast.latest_rows(pipeline.build_stages(load_sources(spark, sf0001))["history_features"])
    found = outcomes.best_with_real_redemption(latest, spark.createDataFrame([], SETTLEMENTS)).drop("redemption")
    assert sorted(found.collect()) == sorted(jobs.best_pressure(spark, sf0001).collect())


def test_outcomes_equal_plain_means(spark, sf0001):
    ads = {(r["customer_key"], r["sku"], r["stats_date"]): r["advertising_pressure_today"]
           for r in jobs.extract_advertising(spark, sf0001).collect()}
    costs = defaultdict(float)
    for r in jobs.extract_unit_cost(spark, sf0001).collect():
        key = r["customer_key"], r["sku"]
        costs[key] = max(costs[key], float(r["unit_cost_price"]))
    days = defaultdict(list)
    for r in jobs.extract_sales(spark, sf0001).collect():
        key = r["customer_key"], r["sku"]
        pressure = ads.get((*key, r["stats_date"]), 0)
        unit = costs[key] if costs[key] > 0 else r["product_price"] - float(r["unit_margin"])
        paid = r["units_ordered"] * r["product_price"] * 0.9
        days[r["sku"]].append((r["stats_date"], pressure, paid * (1 - pressure / 100) - r["units_ordered"] * (unit + 0.5)))
    created = {r["id"]: r["created_at"].date() for r in read_table(spark, sf0001, "recommendations").collect()}
    found = jobs.recommendation_outcomes(spark, sf0001).collect()
    assert len(found) == len(created)
    for row in found:
        for side, sign in (("before", -1), ("after", 1)):
            near = [d for d in days[row["sku"]] if 1 <= sign * (d[0] - created[row["id"]]).days <= 7]
            assert row[f"days_{side}"] == len(near)
            if near:
                assert row[f"pressure_{side}"] == pytest.approx(sum(d[1] for d in near) / len(near))
                assert row[f"profit_{side}"] == pytest.approx(sum(d[2] for d in near) / len(near))
        if row["days_before"] and row["days_after"]:
            gaps = [abs(row[f"pressure_{side}"] - float(row["optimal_pressure"])) for side in ("before", "after")]
            assert row["followed"] == (gaps[1] == 0 or gaps[1] < gaps[0])
        else:
            assert row["followed"] is None


def test_query_values_are_bound_by_name(spark, sf0001):
    sales = read_table(spark, sf0001, "sales_funnel").filter(F.col("customer_key") == jobs.HOT_SELLER)
    march = sales.filter(F.month("date_period") == 3)
    found = jobs.read_query(spark, sf0001)
    assert found.agg(F.sum("loads")).first()[0] == march.count()
    # A made-up attempt to change the query through a value.
    hostile = jobs.MARCH | {"seller": "x' OR '1'='1"}
    assert jobs.read_query(spark, sf0001, values=hostile).count() == 0
    assert jobs.read_query(spark, sf0001, values=jobs.MARCH | {"seller": None}).count() == 0
    with pytest.raises(PySparkException):
        jobs.read_query(spark, sf0001, values={"seller": "x", "first_day": dt.date(2026, 3, 1)}).count()
    assert jobs.read_query(spark, sf0001, "SELECT count(*) AS n FROM sellers", {}).first()["n"] > 0


def test_fitted_impressions_model_plugs_into_the_decision(spark, sf0001):
    history = pipeline.build_stages(load_sources(spark, sf0001))["history_features"]
    model, _ = learning.fit_impressions(history)
    scenarios = forecast.pressure_scenarios(history, [0, 20])
    best = forecast.best_pressure(forecast.add_profit(forecast.add_forecasts(scenarios, models={"impressions": model})))
    rows = best.collect()
    assert rows and all(row["expected_impressions"] >= 0 for row in rows)
    with pytest.raises(KeyError):
        model.predict(scenarios.drop("impressions_m9").limit(3).toPandas())
