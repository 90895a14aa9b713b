-- Best pressure per SKU among the candidates 0, 5, ..., 50.
SELECT @@_best_columns@@
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM (
        SELECT l.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
               CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
        FROM @_latest_features@ AS l
        CROSS JOIN @_base_params@ AS prm
        CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 51, 5)) AS g
    )
) WHERE best_rank = 1
