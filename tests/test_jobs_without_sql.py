"""Jobs whose output SQL cannot state exactly, checked against brute-force rules."""

from __future__ import annotations

from collections import Counter, defaultdict


from adoptima import jobs
from adoptima.sources.tables import read_table


def test_approx_quantiles_lie_within_one_percent_of_rank(spark, sf001):
    approx = {r["category_1_name"]: r for r in jobs.approx_pressure_quantiles(spark, sf001).collect()}
    ads = jobs.extract_advertising(spark, sf001)
    names = jobs.extract_categories(spark, sf001).select("customer_key", "sku", "category_1_name")
    values = defaultdict(list)
    for r in ads.join(names, ["customer_key", "sku"], "left").collect():
        values[r["category_1_name"]].append(r["advertising_pressure_today"])
    assert set(approx) == set(values)
    for category, vals in values.items():
        row, n = approx[category], len(vals)
        assert row["rows"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_approx_distinct_skus_within_error_bounds(spark, sf001):
    approx = {(r["customer_key"], r["date_period"]): r for r in jobs.approx_distinct_skus_daily(spark, sf001).collect()}
    exact_rows, exact_skus = Counter(), defaultdict(set)
    for r in read_table(spark, sf001, "sales_funnel").select("customer_key", "date_period", "sku").collect():
        key = (r["customer_key"], r["date_period"])
        exact_rows[key] += 1
        if r["sku"] is not None:
            exact_skus[key].add(r["sku"])
    assert set(approx) == set(exact_rows)
    errors = []
    for key, row in approx.items():
        assert row["rows"] == exact_rows[key]
        truth = len(exact_skus[key])
        errors.append(abs(row["skus"] - truth) / truth if truth else float(row["skus"] != 0))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_impressions_model_beats_zero_and_reports_held_out_error(spark, sf001):
    report = {(r["kind"], r["name"]): r for r in jobs.fit_impressions_model(spark, sf001).collect()}
    train, test = report[("metrics", "train")], report[("metrics", "test")]
    assert train["rows"] > 0 and test["rows"] > 0
    # Held-out products: the fitted model is at least as close as the naive
    # "same as yesterday" forecast, within 10%.
    assert test["mae_impressions"] <= 1.1 * test["mae_naive"]
    terms = {name for kind, name in report if kind == "coefficient"}
    assert {"intercept", "advertising_pressure_today", "log_impressions_yesterday"} <= terms


def test_stage_row_counts_match_the_stages(spark, sf001):
    counts = {r["stage"]: r["rows"] for r in jobs.stage_row_counts(spark, sf001).collect()}
    assert counts["pressure_scenarios"] == 101 * counts["best_pressure"]
    assert counts["extract_sales"] == jobs.extract_sales(spark, sf001).count()
    assert counts["feature_mart"] >= counts["daily_metrics"] == counts["history_features"]
