-- Earliest recorded unit cost per seller article (the text sku), mapped to its SKU.
SELECT customer_key, marketplace_product_id AS sku, sku AS offer_id, self_cost AS unit_cost_price
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_key, sku
        ORDER BY date_load ASC, self_cost ASC, marketplace_product_id ASC
    ) AS rn
    FROM costs
) WHERE rn = 1
