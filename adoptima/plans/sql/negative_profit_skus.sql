-- Winning scenarios that still lose money, with the source of their unit cost.
SELECT customer_key, sku, stats_date, candidate_pressure AS optimal_pressure, expected_profit,
       CASE WHEN unit_cost_price > 0 THEN 'unit_cost' ELSE 'margin' END AS cost_source
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM @_scenario_forecasts@
) WHERE best_rank = 1 AND expected_profit < 0
