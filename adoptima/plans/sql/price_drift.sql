-- First price (as the forecasts use it) and latest price per product.
WITH ranked AS (
    SELECT *,
        ROW_NUMBER() OVER (PARTITION BY customer_key, product_id
                           ORDER BY created_at ASC, price ASC, offer_id ASC NULLS LAST) AS first_rank,
        ROW_NUMBER() OVER (PARTITION BY customer_key, product_id
                           ORDER BY created_at DESC, price DESC) AS latest_rank
    FROM prices
)
SELECT customer_key, product_id AS sku,
       any_value(price) FILTER (WHERE first_rank = 1) AS first_price,
       any_value(price) FILTER (WHERE latest_rank = 1) AS latest_price,
       count(DISTINCT price) AS price_values,
       CASE WHEN any_value(price) FILTER (WHERE first_rank = 1) <> 0
            THEN CAST(any_value(price) FILTER (WHERE latest_rank = 1) AS DOUBLE)
                 / CAST(any_value(price) FILTER (WHERE first_rank = 1) AS DOUBLE) - 1 END AS drift
FROM ranked
GROUP BY customer_key, product_id
