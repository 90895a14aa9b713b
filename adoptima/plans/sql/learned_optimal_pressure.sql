-- best_pressure with each category's fitted slopes (the fixed values where a fit is null).
WITH pf AS MATERIALIZED (SELECT * FROM @fit_position_response@),
cf AS MATERIALIZED (SELECT * FROM @fit_conversion_response@),
scored AS (
    SELECT l.*, coalesce(pf.slope, 0.85) AS position_slope, coalesce(cf.slope, 0.00035) AS cr1_slope,
           CAST(NULL AS DOUBLE) AS fixed_cost_override, CAST(NULL AS DOUBLE) AS redemption_override,
           CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure, CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM @_latest_features@ AS l
    LEFT JOIN pf ON l.category_1_name IS NOT DISTINCT FROM pf.category_1_name
                AND l.category_2_name IS NOT DISTINCT FROM pf.category_2_name
                AND l.type_name IS NOT DISTINCT FROM pf.type_name
    LEFT JOIN cf ON l.category_1_name IS NOT DISTINCT FROM cf.category_1_name
                AND l.category_2_name IS NOT DISTINCT FROM cf.category_2_name
                AND l.type_name IS NOT DISTINCT FROM cf.type_name
    CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
)
SELECT @@_best_columns@@
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM scored
) WHERE best_rank = 1
