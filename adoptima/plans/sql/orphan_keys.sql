-- Keys without a match in their reference table, per check and seller.
WITH product_keys AS (SELECT DISTINCT customer_key, sku FROM products),
checks AS (
    SELECT 'sales_sku_without_product' AS check_name, customer_key, sku FROM (SELECT DISTINCT customer_key, sku FROM sales_funnel)
    UNION ALL SELECT 'ad_sku_without_product', customer_key, sku FROM (SELECT DISTINCT customer_key, models_sku AS sku FROM ad_stats)
    UNION ALL SELECT 'price_sku_without_product', customer_key, sku FROM (SELECT DISTINCT customer_key, product_id AS sku FROM prices)
    UNION ALL SELECT 'cost_sku_without_product', customer_key, sku FROM (SELECT DISTINCT customer_key, marketplace_product_id AS sku FROM costs)
)
SELECT c.check_name, c.customer_key, count(*) AS keys
FROM checks AS c
WHERE NOT EXISTS (SELECT 1 FROM product_keys AS p WHERE p.customer_key = c.customer_key AND p.sku = c.sku)
GROUP BY c.check_name, c.customer_key
UNION ALL
SELECT 'product_type_unknown', customer_key, count(*)
FROM (SELECT DISTINCT customer_key, sku FROM products AS p
      WHERE NOT EXISTS (SELECT 1 FROM categories AS c WHERE c.type_id = p.type_id))
GROUP BY customer_key
UNION ALL
SELECT 'seller_unregistered', customer_key, 1
FROM (SELECT DISTINCT customer_key FROM sales_funnel) AS s
WHERE NOT EXISTS (SELECT 1 FROM sellers AS r WHERE r.customer_key = s.customer_key)
