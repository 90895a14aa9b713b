-- The most profitable scenario per SKU (highest profit, then the lowest pressure).
SELECT customer_key, stats_date, sku, offer_id, advertising_pressure_today AS current_pressure,
       candidate_pressure AS optimal_pressure, expected_position, expected_impressions,
       expected_cr1, expected_cr2, expected_orders, expected_profit
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_key, sku, stats_date
        ORDER BY expected_profit DESC NULLS LAST, candidate_pressure ASC
    ) AS best_rank
    FROM @_scenario_forecasts@
) WHERE best_rank = 1
