"""Extract and feature-build edge cases (every row is made up for the test)."""

from __future__ import annotations

import pytest
from frames import D, day, sales_row, sources, ts

from adoptima.functions.numeric import clip
from adoptima.plans import extract, pipeline

SKU = 3_000_000_001


def ad(expences, revenue, load, sku=SKU, date="2026-01-01", seller="S1"):
    return {"models_sku": sku, "date_period": day(date), "expences": D(expences), "revenue": D(revenue),
            "date_load": ts(load), "customer_key": seller}


def test_zero_revenue_reload_never_hides_an_older_valid_load(spark):
    rows = extract.extract_advertising(sources(spark, ad_stats=[
        ad("10", "100", "2026-01-02 09:00:00"), ad("30", "0", "2026-01-02 11:00:00"),
    ]).ad_stats).collect()
    assert len(rows) == 1 and rows[0]["advertising_pressure_today"] == 10
    assert rows[0]["advertising_budget_today"] == pytest.approx(0.1)


def test_pressure_rounds_half_away_from_zero_in_decimals(spark):
    rows = extract.extract_advertising(sources(spark, ad_stats=[
        ad("145", "1000", "2026-01-02 09:00:00"),
        ad("1", "8", "2026-01-02 09:00:00", sku=2),      # 12.5 -> 13
        ad("250", "100", "2026-01-02 09:00:00", sku=3),  # 250, not capped
    ]).ad_stats).collect()
    got = {r["sku"]: r["advertising_pressure_today"] for r in rows}
    assert got == {SKU: 15, 2: 13, 3: 250}


def test_latest_load_wins_ties_to_smaller_spend(spark):
    rows = extract.extract_advertising(sources(spark, ad_stats=[
        ad("20", "100", "2026-01-02 09:00:00"), ad("5", "100", "2026-01-05 09:00:00"),
        ad("7", "100", "2026-01-05 09:00:00"),
    ]).ad_stats).collect()
    assert [r["advertising_pressure_today"] for r in rows] == [5]


def test_sales_keep_lowest_position_then_smallest_id(spark):
    rows = [sales_row(id=7, position_category=D("12.5")), sales_row(id=3, position_category=D("12.5")),
            sales_row(id=1, position_category=D("13"))]
    for parts in (1, 3):
        s = sources(spark, sales_funnel=rows)
        out = extract.extract_sales(s.sales_funnel.repartition(parts), s.sellers).collect()
        assert [r["id"] for r in out] == [3]


def test_sales_filters_and_typed_columns(spark):
    rows = [
        sales_row(id=1, revenue=D("2.5"), ordered_units=1, hits_tocart=0, position_category=D("7.125")),
        sales_row(id=2, ordered_units=0, sku=2),
        sales_row(id=3, position_category=None, sku=3),
        sales_row(id=4, conv_tocart=None, sku=4),
        sales_row(id=5, sku=5, ordered_units=1_000_000, hits_tocart=10, revenue=D("3000000000.0000")),
        sales_row(id=6, sku=6, ordered_units=3, revenue=D("10.0000"), conv_tocart=D("3.3350")),
    ]
    s = sources(spark, sales_funnel=rows, sellers=[{"customer_key": "S1", "project_index": "P-1"}])
    out = {r["id"]: r for r in extract.extract_sales(s.sales_funnel, s.sellers).collect()}
    assert sorted(out) == [1, 5, 6]
    assert out[1]["ordered_amount"] == 3
    assert out[1]["cr2"] == 0.0
    assert out[1]["search_and_catalog_position"] == D("7.13")
    assert out[1]["unit_margin"] == D("1.25")
    assert out[1]["project_index"] == "P-1"
    assert out[5]["units_ordered"] == 1_000_000 and out[5]["cr2"] == 1.0
    assert out[5]["ordered_amount"] == 3_000_000_000
    assert out[6]["unit_margin"] == D("1.67")  # 10 / 3 / 2 = 1.666..
    assert out[6]["cr1"] == D("0.0334")        # 3.335% -> 0.03335 -> 0.0334
    assert out[6]["product_price"] == pytest.approx(10 / 3)


def test_first_price_and_cost_are_all_time_earliest(spark):
    s = sources(
        spark,
        prices=[{"product_id": SKU, "offer_id": "A", "price": D("120"), "created_at": ts("2026-02-01 00:00:00"), "customer_key": "S1"},
                {"product_id": SKU, "offer_id": "A", "price": D("100"), "created_at": ts("2026-01-01 00:00:00"), "customer_key": "S1"}],
        costs=[{"marketplace_product_id": SKU, "sku": "A", "self_cost": D("40"), "date_load": ts("2026-01-01 00:00:00"), "customer_key": "S1"},
               {"marketplace_product_id": SKU, "sku": "A-B", "self_cost": D("45"), "date_load": ts("2026-01-01 00:00:00"), "customer_key": "S1"},
               {"marketplace_product_id": SKU, "sku": "A", "self_cost": D("60"), "date_load": ts("2026-03-01 00:00:00"), "customer_key": "S1"}],
    )
    assert [r["morning_price_unchanged"] for r in extract.extract_prices(s.prices).collect()] == [D("100")]
    costs = {r["offer_id"]: r["unit_cost_price"] for r in extract.extract_unit_cost(s.costs).collect()}
    assert costs == {"A": D("40"), "A-B": D("45")}


def test_two_cost_articles_double_the_daily_sums(spark):
    s = sources(
        spark,
        sales_funnel=[sales_row(hits_view_search=100)],
        costs=[{"marketplace_product_id": SKU, "sku": "A", "self_cost": D("40"), "date_load": ts("2026-01-01 00:00:00"), "customer_key": "S1"},
               {"marketplace_product_id": SKU, "sku": "A-B", "self_cost": D("45"), "date_load": ts("2026-01-01 00:00:00"), "customer_key": "S1"}],
    )
    stages = pipeline.build_stages(s)
    assert stages["feature_mart"].count() == 2
    daily = stages["daily_metrics"].collect()
    assert len(daily) == 1
    assert daily[0]["search_and_catalog_impressions"] == 200
    assert daily[0]["unit_cost_price"] == 45


def test_sku_without_product_keeps_its_row_with_null_offer(spark):
    s = sources(
        spark,
        sales_funnel=[sales_row()],
        prices=[{"product_id": SKU, "offer_id": "P-1", "price": D("10"), "created_at": ts("2026-01-01 00:00:00"), "customer_key": "S1"}],
    )
    mart = pipeline.build_stages(s)["feature_mart"].collect()
    assert len(mart) == 1 and mart[0]["offer_id"] is None
    assert mart[0]["morning_price_unchanged"] == 10.0
    assert mart[0]["advertising_pressure_today"] == 0.0
    assert mart[0]["base_fixed_cost_per_unit"] == 0.5


def test_null_group_keys_survive_and_sum_of_nothing_is_zero(spark):
    s = sources(spark, sales_funnel=[sales_row(hits_tocart=None, company_name=None)])
    daily = pipeline.build_stages(s)["daily_metrics"].collect()
    assert len(daily) == 1
    assert daily[0]["model"] is None and daily[0]["company_name"] is None
    assert daily[0]["added_to_cart_total"] == 0.0


def test_clip_keeps_missing_values(spark):
    df = spark.createDataFrame([(None,), (-0.1,), (1.2,), (0.5,)], "v double")
    assert [r[0] for r in df.select(clip(df["v"], 0.0, 1.0)).collect()] == [None, 0.0, 1.0, 0.5]


def test_latest_day_is_per_sku(spark):
    rows = [sales_row(id=1, sku=1, date_period=day("2026-01-01")), sales_row(id=2, sku=1, date_period=day("2026-01-03")),
            sales_row(id=3, sku=2, date_period=day("2026-01-10"))]
    best = {r["sku"]: r["stats_date"].isoformat() for r in
            pipeline.build_stages(sources(spark, sales_funnel=rows))["best_pressure"].collect()}
    assert best == {1: "2026-01-03", 2: "2026-01-10"}


def test_one_seller_equals_filtering_all_sellers(spark):
    rows = [sales_row(id=1, customer_key="S1"), sales_row(id=2, customer_key="S2", position_category=D("1"))]
    all_sellers = pipeline.build_stages(sources(spark, sales_funnel=rows))["best_pressure"]
    one = pipeline.build_stages(sources(spark, sales_funnel=rows).for_seller("S1"))["best_pressure"]
    assert sorted(one.collect()) == sorted(all_sellers.filter("customer_key = 'S1'").collect())
