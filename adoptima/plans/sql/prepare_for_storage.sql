-- The chosen rows rounded half away from zero to the stored scales.
SELECT customer_key, stats_date, sku, offer_id,
       CAST(round(CAST(current_pressure AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) AS current_pressure,
       CAST(round(CAST(optimal_pressure AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) AS optimal_pressure,
       CAST(round(CAST(expected_position AS DECIMAL(38, 18)), 4) AS DECIMAL(12, 4)) AS expected_position,
       CAST(round(CAST(expected_impressions AS DECIMAL(38, 18)), 4) AS DECIMAL(18, 4)) AS expected_impressions,
       CAST(round(CAST(expected_cr1 AS DECIMAL(38, 18)), 9) AS DECIMAL(12, 9)) AS expected_cr1,
       CAST(round(CAST(expected_cr2 AS DECIMAL(38, 18)), 9) AS DECIMAL(12, 9)) AS expected_cr2,
       CAST(round(CAST(expected_orders AS DECIMAL(38, 18)), 4) AS DECIMAL(18, 4)) AS expected_orders,
       CAST(round(CAST(expected_profit AS DECIMAL(38, 18)), 4) AS DECIMAL(18, 4)) AS expected_profit
FROM @best_pressure@
