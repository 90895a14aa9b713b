-- Forecast accuracy of impressions and orders per product type.
SELECT c.type_name, count(*) AS rows,
       avg(abs(b.expected_impressions - b.actual_impressions)) AS mae_impressions,
       avg(abs(b.expected_orders - b.actual_orders)) AS mae_orders,
       avg(CASE WHEN b.actual_orders > 0 THEN abs(b.expected_orders - b.actual_orders) / b.actual_orders END) AS mape_orders,
       avg(b.expected_orders - b.actual_orders) AS bias_orders
FROM @forecast_backtest@ AS b
LEFT JOIN @extract_categories@ AS c ON b.customer_key = c.customer_key AND b.sku = c.sku
GROUP BY c.type_name
