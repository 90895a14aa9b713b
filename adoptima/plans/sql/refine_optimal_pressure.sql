-- Coarse grid 0..100 by 10, then every integer within 9 of the coarse winner.
WITH coarse AS (
    SELECT customer_key, sku, stats_date, candidate_pressure AS coarse_pressure FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                     ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
        FROM (
            SELECT l.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
                   CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
            FROM @_latest_features@ AS l
            CROSS JOIN @_base_params@ AS prm
            CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101, 10)) AS g
        )
    ) WHERE best_rank = 1
), fine AS (
    SELECT l.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
           CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM @_latest_features@ AS l
    JOIN coarse AS c ON l.customer_key IS NOT DISTINCT FROM c.customer_key AND l.sku = c.sku AND l.stats_date = c.stats_date
    CROSS JOIN @_base_params@ AS prm
    CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
    WHERE g.candidate_pressure BETWEEN greatest(0, c.coarse_pressure - 9) AND least(100, c.coarse_pressure + 9)
)
SELECT @@_best_columns@@
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                 ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
    FROM fine
) WHERE best_rank = 1
