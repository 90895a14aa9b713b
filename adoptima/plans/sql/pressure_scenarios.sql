-- Each SKU's latest feature row crossed with the pressures 0..100.
SELECT customer_key, sku, candidate_pressure, stats_date, offer_id, advertising_pressure_today,
       advertising_pressure_yesterday, search_and_catalog_position_yesterday, impressions_yesterday,
       cr1, cr1_yesterday, cr1_avg5, cr1_avg15, cr2, cr2_yesterday, cr2_avg5, cr2_avg15,
       product_price, unit_cost_price, unit_margin, redemption_prct, base_fixed_cost_per_unit
FROM @_scenario_forecasts@
