-- Expected profit of every pressure scenario.
SELECT customer_key, sku, candidate_pressure, stats_date, offer_id, advertising_pressure_today,
       expected_position, expected_impressions, expected_cr1, expected_cr2, expected_orders, expected_profit
FROM @_scenario_forecasts@
