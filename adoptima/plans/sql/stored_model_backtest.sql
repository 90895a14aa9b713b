-- Errors of fixed coefficients and of those learned by the first of each month, on the days after it.
WITH h AS MATERIALIZED (SELECT *, CAST(advertising_pressure_today AS DOUBLE) AS p FROM @_all_history_rows@),
dates AS (SELECT CAST(d AS DATE) AS model_date FROM (VALUES ('2026-03-01'), ('2026-04-01'), ('2026-05-01'), ('2026-06-01')) AS v(d)),
prev AS (
    SELECT customer_key, sku, stats_date, max(search_and_catalog_position) AS position
    FROM h GROUP BY customer_key, sku, stats_date
), pairs AS (
    SELECT h.*, h.advertising_pressure_today - h.advertising_pressure_yesterday AS dx,
           h.search_and_catalog_position - v.position AS dy
    FROM h
    JOIN prev AS v ON v.customer_key IS NOT DISTINCT FROM h.customer_key AND v.sku = h.sku AND v.stats_date = h.stats_date - 1
    WHERE h.search_and_catalog_position IS NOT NULL AND v.position IS NOT NULL
), pf AS MATERIALIZED (
    SELECT model_date, category_1_name, category_2_name, type_name,
           CASE WHEN sum(dx * dx) <> 0 THEN -sum(dx * dy) / sum(dx * dx) END AS slope
    FROM pairs JOIN dates ON stats_date < model_date GROUP BY ALL
), cf AS MATERIALIZED (
    SELECT model_date, category_1_name, category_2_name, type_name, CASE WHEN var_pop(p) > 0 THEN regr_slope(cr1, p) END AS slope
    FROM h JOIN dates ON stats_date < model_date WHERE cr1 IS NOT NULL GROUP BY ALL
), later AS (
    SELECT h.*, (SELECT max(model_date) FROM dates WHERE model_date <= h.stats_date) AS model_date,
           (CASE WHEN cr1_avg15 IS NULL THEN 0 ELSE 1 END + CASE WHEN cr1_avg5 IS NULL THEN 0 ELSE 1 END
            + CASE WHEN cr1_yesterday IS NULL THEN 0 ELSE 1 END + CASE WHEN cr1 IS NULL THEN 0 ELSE 1 END) AS cr1_n,
           least(greatest(CASE WHEN cr1_n > 0 THEN (coalesce(cr1_avg15, 0) + coalesce(cr1_avg5, 0)
               + coalesce(cr1_yesterday, 0) + coalesce(cr1, 0)) / cr1_n ELSE 0.0 END, 0.0), 1.0) AS cr1_base
    FROM h WHERE stats_date >= DATE '2026-03-01'
), forecasts AS (
    SELECT l.*, coalesce(pf.slope, 0.85) AS position_slope, coalesce(cf.slope, 0.00035) AS cr1_slope,
           coalesce(search_and_catalog_position_yesterday, 0.0) AS before, p - coalesce(advertising_pressure_yesterday, 0.0) AS moved
    FROM later AS l
    LEFT JOIN pf ON l.model_date = pf.model_date AND l.category_1_name IS NOT DISTINCT FROM pf.category_1_name
                AND l.category_2_name IS NOT DISTINCT FROM pf.category_2_name AND l.type_name IS NOT DISTINCT FROM pf.type_name
    LEFT JOIN cf ON l.model_date = cf.model_date AND l.category_1_name IS NOT DISTINCT FROM cf.category_1_name
                AND l.category_2_name IS NOT DISTINCT FROM cf.category_2_name AND l.type_name IS NOT DISTINCT FROM cf.type_name
)
SELECT model_date, category_1_name, category_2_name, type_name, count(*) AS rows,
       avg(abs(greatest(before - moved * 0.85, 1.0) - search_and_catalog_position)) AS position_error_fixed,
       avg(abs(greatest(before - moved * position_slope, 1.0) - search_and_catalog_position)) AS position_error_learned,
       avg(abs(least(greatest(cr1_base + p * 0.00035, 0.0), 1.0) - cr1)) AS cr1_error_fixed,
       avg(abs(least(greatest(cr1_base + p * cr1_slope, 0.0), 1.0) - cr1)) AS cr1_error_learned
FROM forecasts GROUP BY ALL
