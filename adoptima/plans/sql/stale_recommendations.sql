-- Products whose newest cleaned sales day is later than their newest stored recommendation.
WITH sales AS (SELECT sku, max(stats_date) AS latest_sales_date FROM @extract_sales@ GROUP BY sku),
stored AS (
    SELECT sku, max(stats_date) AS stored_date, arg_max(optimal_pressure, stats_date) AS stored_optimal_pressure
    FROM recommendations GROUP BY sku
)
SELECT s.sku, r.stored_date, s.latest_sales_date,
       CAST(datediff('day', r.stored_date, s.latest_sales_date) AS INTEGER) AS days_behind,
       r.stored_optimal_pressure
FROM sales AS s LEFT JOIN stored AS r ON s.sku = r.sku
WHERE r.stored_date IS NULL OR datediff('day', r.stored_date, s.latest_sales_date) > 0
