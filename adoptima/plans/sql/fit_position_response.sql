-- Per category: day-over-day position change regressed through the origin on the pressure change.
WITH h AS MATERIALIZED (SELECT * FROM @_all_history_rows@),
prev AS (
    SELECT customer_key, sku, stats_date, max(search_and_catalog_position) AS position
    FROM h GROUP BY customer_key, sku, stats_date
), pairs AS (
    SELECT h.category_1_name, h.category_2_name, h.type_name,
           h.advertising_pressure_today - h.advertising_pressure_yesterday AS dx,
           h.search_and_catalog_position - p.position AS dy
    FROM h
    JOIN prev AS p ON p.customer_key IS NOT DISTINCT FROM h.customer_key AND p.sku = h.sku
                  AND p.stats_date = h.stats_date - 1
    WHERE h.search_and_catalog_position IS NOT NULL AND p.position IS NOT NULL
)
SELECT category_1_name, category_2_name, type_name, count(*) AS pairs,
       CASE WHEN sum(dx * dx) <> 0 THEN -sum(dx * dy) / sum(dx * dx) END AS slope
FROM pairs GROUP BY ALL
