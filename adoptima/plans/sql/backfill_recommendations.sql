-- Best pressure for every SKU-day with history features.
SELECT @@_best_columns@@
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM (
        SELECT h.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
               CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
        FROM @_all_history_rows@ AS h
        CROSS JOIN @_base_params@ AS prm
        CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
        WHERE h.sku IS NOT NULL
    )
) WHERE best_rank = 1
