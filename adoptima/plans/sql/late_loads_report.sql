-- Rows, late rows (delay of two days or more) and the largest delay per seller.
SELECT 'sales_funnel' AS table_name, customer_key, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', date_period, CAST(date_load AS DATE)) >= 2) AS late_rows,
       CAST(max(datediff('day', date_period, CAST(date_load AS DATE))) AS INTEGER) AS max_delay_days
FROM sales_funnel GROUP BY customer_key
UNION ALL
SELECT 'ad_stats', customer_key, count(*),
       count(*) FILTER (WHERE datediff('day', date_period, CAST(date_load AS DATE)) >= 2),
       CAST(max(datediff('day', date_period, CAST(date_load AS DATE))) AS INTEGER)
FROM ad_stats GROUP BY customer_key
