"""Forecast formulas, the pressure grid, model hooks and the best pick (values are made up)."""

from __future__ import annotations

import pytest
from frames import day

from adoptima.operators.models import LinearPressureModel, ScaledPressureModel
from adoptima.plans import forecast, variants
from adoptima.params import DEFAULT_PARAMS

ROW_SCHEMA = (
    "customer_key string, sku bigint, stats_date date, offer_id string, id bigint, "
    "advertising_pressure_today double, advertising_pressure_yesterday double, "
    "search_and_catalog_position_yesterday double, impressions_yesterday double, "
    "cr1 double, cr1_yesterday double, cr1_avg5 double, cr1_avg15 double, "
    "cr2 double, cr2_yesterday double, cr2_avg5 double, cr2_avg15 double, "
    "product_price double, unit_cost_price double, unit_margin double, "
    "base_fixed_cost_per_unit double, redemption_prct double"
)


# One made-up product on one day.
PRODUCT = dict(
    customer_key="S7", sku=501, stats_date=day("2026-03-14"), offer_id="LAMP-2", id=77,
    advertising_pressure_today=21.0, advertising_pressure_yesterday=12.0,
    search_and_catalog_position_yesterday=64.0, impressions_yesterday=2500.0,
    cr1=0.09, cr1_yesterday=0.07, cr1_avg5=0.06, cr1_avg15=0.10,
    cr2=0.22, cr2_yesterday=0.28, cr2_avg5=0.26, cr2_avg15=0.24,
    product_price=240.0, unit_cost_price=95.0, unit_margin=120.0,
    base_fixed_cost_per_unit=0.5, redemption_prct=0.9,
)
CR1_COLUMNS = ["cr1", "cr1_yesterday", "cr1_avg5", "cr1_avg15"]
WEAK = dict.fromkeys(CR1_COLUMNS, 0.012)


def plain_forecast(p, **overrides):
    """Position, impressions, both rates, orders and profit at pressure ``p``, by the formulas in plain Python."""
    row = PRODUCT | overrides
    position = max(1, row["search_and_catalog_position_yesterday"] - 0.85 * (p - row["advertising_pressure_yesterday"]))
    impressions = row["impressions_yesterday"] * (1 + p / 180) * (1 + max(0, 100 - position) / 250)
    cr1 = sum(row[c] for c in CR1_COLUMNS) / 4 + 0.00035 * p
    cr2 = sum(row[c.replace("cr1", "cr2")] for c in CR1_COLUMNS) / 4 - 0.00005 * p
    orders = impressions * cr1 * cr2
    paid = orders * row["product_price"] * row["redemption_prct"]
    return position, impressions, cr1, cr2, orders, paid * (1 - p / 100) - orders * (row["unit_cost_price"] + 0.5)


def plain_best(**overrides):
    return max(range(101), key=lambda p: (plain_forecast(p, **overrides)[-1], -p))


def feature_row(spark, **overrides):
    values = PRODUCT | overrides
    names = [part.strip().split(" ")[0] for part in ROW_SCHEMA.split(",")]
    return spark.createDataFrame([tuple(values[n] for n in names)], ROW_SCHEMA)


def scenarios(spark, grid=range(101), models=None, **kw):
    rows = forecast.expand_scenarios(feature_row(spark, **kw), grid)
    return forecast.add_profit(forecast.add_forecasts(rows, DEFAULT_PARAMS, models))


def by_pressure(df):
    return {r["candidate_pressure"]: r for r in df.collect()}


def test_grid_gives_one_row_per_candidate_in_order(spark):
    rows = forecast.expand_scenarios(feature_row(spark), [0, 50, 100]).collect()
    assert [r["candidate_pressure"] for r in rows] == [0, 50, 100]


def test_more_pressure_improves_position_and_impressions(spark):
    out = by_pressure(scenarios(spark, [0, 100]))
    assert out[100]["expected_position"] < out[0]["expected_position"]
    assert out[100]["expected_impressions"] > out[0]["expected_impressions"]


def test_plain_formulas_give_the_documented_example():
    same = dict.fromkeys(CR1_COLUMNS, 0.1) | {c.replace("cr1", "cr2"): 0.2 for c in CR1_COLUMNS}
    found = plain_forecast(
        50, **same, search_and_catalog_position_yesterday=100.0, advertising_pressure_yesterday=10.0, impressions_yesterday=1000.0
    )
    assert found[:5] == pytest.approx((66, 1451.555556, 0.1175, 0.1975, 33.685161), rel=1e-6)


@pytest.mark.parametrize("p", [0, 35, 86, 100])
def test_forecast_and_profit_follow_the_formulas(spark, p):
    row = by_pressure(scenarios(spark))[p]
    assert [row[c] for c in [*forecast.FORECAST_COLUMNS, "expected_profit"]] == pytest.approx(plain_forecast(p))


@pytest.mark.parametrize("overrides", [{}, WEAK])
def test_best_pressure_is_the_peak_of_the_plain_profits(spark, overrides):
    best = forecast.best_pressure(scenarios(spark, **overrides)).first()
    assert best["optimal_pressure"] == plain_best(**overrides) and best["current_pressure"] == 21.0
    assert best["expected_profit"] == pytest.approx(plain_forecast(best["optimal_pressure"], **overrides)[-1])


def test_todays_pressure_only_changes_the_reported_current_pressure(spark):
    base = forecast.best_pressure(scenarios(spark, **WEAK)).first()
    moved = forecast.best_pressure(scenarios(spark, **WEAK, advertising_pressure_today=33.0)).first()
    assert moved["current_pressure"] == 33.0
    for c in forecast.FORECAST_COLUMNS + ["optimal_pressure", "expected_profit"]:
        assert moved[c] == base[c]


def test_models_replace_formulas_unclipped_position_clipped_rate(spark):
    class Constant:
        def __init__(self, value):
            self.value = value

        def predict(self, frame):
            return [self.value] * len(frame)

    out = by_pressure(scenarios(spark, [0, 10], models={"position": Constant(-5.0), "cr1": Constant(1.4)}))
    assert out[0]["expected_position"] == -5.0
    assert out[0]["expected_cr1"] == 1.0
    # Impressions read the model's position, 105 places better than the hundredth.
    assert out[0]["expected_impressions"] == pytest.approx(2500 * (1 + 105 / 250))


def test_pressure_models_are_row_wise(spark):
    models = {"position": LinearPressureModel(40, -0.5), "cr1": ScaledPressureModel(0.02, 10)}
    rows = forecast.expand_scenarios(feature_row(spark), range(101)).repartition(7)
    out = by_pressure(forecast.add_forecasts(rows, DEFAULT_PARAMS, models))
    assert out[100]["expected_position"] == pytest.approx(-10.0)
    assert out[50]["expected_cr1"] == pytest.approx(0.12)
    assert out[100]["expected_impressions"] == pytest.approx(
        2500 * (1 + 100 / 180) * (1 + 110 / 250)
    )


def test_refined_search_equals_full_grid_on_single_peaked_profit(spark):
    latest = feature_row(spark, **WEAK)
    assert variants.refine_best(latest).first()["optimal_pressure"] == plain_best(**WEAK)


def test_uplift_is_gain_over_todays_pressure(spark):
    row = variants.profit_uplift(feature_row(spark, **WEAK)).first()
    today = plain_forecast(21, **WEAK)[-1]
    assert row["profit_at_current"] == pytest.approx(today)
    assert row["uplift"] == pytest.approx(row["optimal_profit"] - today)
    assert row["uplift"] >= 0


def test_higher_fixed_cost_never_raises_profit(spark):
    out = {r["scenario"]: r for r in variants.sensitivity(feature_row(spark, **WEAK)).collect()}
    assert set(out) == {"base", "fixed_cost_2", "redemption_0_7", "position_slope_1_2"}
    assert out["fixed_cost_2"]["expected_profit"] <= out["base"]["expected_profit"]
    assert out["base"]["optimal_pressure"] == plain_best(**WEAK)


def test_missing_inputs_count_as_zero(spark):
    row = feature_row(
        spark, **dict.fromkeys(CR1_COLUMNS), search_and_catalog_position_yesterday=None, impressions_yesterday=None,
        product_price=None, unit_cost_price=None, unit_margin=None, redemption_prct=None,
    )
    out = by_pressure(forecast.add_profit(forecast.add_forecasts(forecast.expand_scenarios(row, [0]))))
    assert out[0]["expected_position"] == pytest.approx(10.2)  # 0 - 0.85 * (0 - 12)
    assert out[0]["expected_impressions"] == pytest.approx(1 * (1 + 89.8 / 250))
    assert out[0]["expected_cr1"] == 0.0
    assert out[0]["expected_profit"] == pytest.approx(-0.0)


def test_scenario_columns_are_published_in_order(spark):
    from adoptima.plans.pipeline import public_view

    out = public_view("pressure_scenarios", forecast.expand_scenarios(feature_row(spark), [0]))
    assert out.columns[:3] == ["customer_key", "sku", "candidate_pressure"]
    assert dict(out.dtypes)["candidate_pressure"] == "int"
