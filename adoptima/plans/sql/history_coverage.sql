-- Completeness of each product's daily history.
WITH steps AS (
    SELECT customer_key, sku, stats_date,
           datediff('day', lag(stats_date) OVER (PARTITION BY customer_key, sku ORDER BY stats_date), stats_date) AS step
    FROM @daily_metrics@
)
SELECT customer_key, sku, min(stats_date) AS first_date, max(stats_date) AS last_date, count(*) AS days,
       CAST(datediff('day', min(stats_date), max(stats_date)) + 1 AS INTEGER) AS span_days,
       CAST(datediff('day', min(stats_date), max(stats_date)) + 1 - count(*) AS BIGINT) AS gap_days,
       CAST(coalesce(max(greatest(step - 1, 0)), 0) AS INTEGER) AS longest_gap,
       count(*) FILTER (WHERE step = 1) AS lag1_hits
FROM steps
GROUP BY customer_key, sku
