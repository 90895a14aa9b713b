-- Rows, latest measured day and latest load per seller in each loaded source.
SELECT 'sales_funnel' AS table_name, customer_key, count(*) AS rows, max(date_period) AS max_period,
       max(date_load) AS max_load FROM sales_funnel GROUP BY customer_key
UNION ALL
SELECT 'ad_stats', customer_key, count(*), max(date_period), max(date_load) FROM ad_stats GROUP BY customer_key
UNION ALL
SELECT 'prices', customer_key, count(*), CAST(NULL AS DATE), max(created_at) FROM prices GROUP BY customer_key
UNION ALL
SELECT 'costs', customer_key, count(*), CAST(NULL AS DATE), max(date_load) FROM costs GROUP BY customer_key
