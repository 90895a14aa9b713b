-- Best pressure and profit per SKU under four named parameter sets.
WITH params AS (
    SELECT 'base' AS scenario, 0.85 AS position_slope, 0.00035 AS cr1_slope,
           CAST(NULL AS DOUBLE) AS fixed_cost_override, CAST(NULL AS DOUBLE) AS redemption_override
    UNION ALL SELECT 'fixed_cost_2', 0.85, 0.00035, 2.0, NULL
    UNION ALL SELECT 'redemption_0_7', 0.85, 0.00035, NULL, 0.7
    UNION ALL SELECT 'position_slope_1_2', 1.2, 0.00035, NULL, NULL
), scored AS (
    SELECT l.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
           CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM @_latest_features@ AS l
    CROSS JOIN (SELECT scenario, CAST(position_slope AS DOUBLE) AS position_slope, CAST(cr1_slope AS DOUBLE) AS cr1_slope,
                       CAST(fixed_cost_override AS DOUBLE) AS fixed_cost_override,
                       CAST(redemption_override AS DOUBLE) AS redemption_override FROM params) AS prm
    CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
)
SELECT customer_key, sku, stats_date, scenario, candidate_pressure AS optimal_pressure, expected_profit
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date, scenario
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM scored
) WHERE best_rank = 1
