-- SKUs found under more than one seller in any source.
WITH pairs AS (
    SELECT sku, customer_key FROM products
    UNION SELECT sku, customer_key FROM sales_funnel
    UNION SELECT models_sku, customer_key FROM ad_stats
    UNION SELECT product_id, customer_key FROM prices
    UNION SELECT marketplace_product_id, customer_key FROM costs
)
SELECT sku, count(*) AS sellers, list_sort(list(customer_key)) AS seller_keys
FROM pairs WHERE customer_key IS NOT NULL
GROUP BY sku HAVING count(*) > 1
