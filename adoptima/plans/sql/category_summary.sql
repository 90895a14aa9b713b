-- Per category triple: products, mean pressures, total expected profit and share raised.
SELECT c.category_1_name, c.category_2_name, c.type_name, count(*) AS skus,
       avg(b.current_pressure) AS mean_current_pressure,
       avg(CAST(b.optimal_pressure AS DOUBLE)) AS mean_optimal_pressure,
       sum(b.expected_profit) AS total_expected_profit,
       avg(CASE WHEN b.optimal_pressure > b.current_pressure THEN 1.0 ELSE 0.0 END) AS share_raise
FROM @best_pressure@ AS b
LEFT JOIN @extract_categories@ AS c ON b.customer_key = c.customer_key AND b.sku = c.sku
GROUP BY ALL
