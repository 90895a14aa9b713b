-- Forecasts of every pressure scenario.
SELECT customer_key, sku, candidate_pressure, stats_date, expected_position, expected_impressions,
       expected_cr1, expected_cr2, expected_orders
FROM @_scenario_forecasts@
