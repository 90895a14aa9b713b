-- Profit gained per SKU by moving today's pressure to the recommended one. The latest
-- feature rows are computed once, so both profits come from the same inputs.
WITH latest AS MATERIALIZED (SELECT * FROM @_latest_features@),
scenarios AS (
    SELECT l.*, prm.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
           CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM latest AS l
    CROSS JOIN @_base_params@ AS prm
    CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
), best AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key, sku, stats_date
                                     ORDER BY expected_profit DESC NULLS LAST, candidate_pressure) AS best_rank
        FROM scenarios
    ) WHERE best_rank = 1
), current AS (
    SELECT l.*, prm.*, CAST(l.advertising_pressure_today AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM latest AS l
    CROSS JOIN @_base_params@ AS prm
)
SELECT b.customer_key, b.sku, b.stats_date, b.advertising_pressure_today AS current_pressure,
       b.candidate_pressure AS optimal_pressure, c.expected_profit AS profit_at_current,
       b.expected_profit AS optimal_profit, b.expected_profit - c.expected_profit AS uplift
FROM best AS b
JOIN current AS c
  ON b.customer_key IS NOT DISTINCT FROM c.customer_key AND b.sku = c.sku AND b.stats_date = c.stats_date
