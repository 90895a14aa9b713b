-- Earliest recorded price per seller and product.
SELECT customer_key, product_id AS sku, offer_id, price AS morning_price_unchanged,
       CAST(-3 AS INTEGER) AS price_elasticity_conversion_views_to_order
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_key, product_id
        ORDER BY created_at ASC, price ASC, offer_id ASC NULLS LAST
    ) AS rn
    FROM prices
) WHERE rn = 1
