-- Every product row with its category names; unknown types give null names.
SELECT p.customer_key, p.sku, p.offer_id, c.category_1_name, c.category_2_name, c.type_name
FROM products AS p
LEFT JOIN (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY type_id
            ORDER BY category_1_name NULLS LAST, category_2_name NULLS LAST, type_name NULLS LAST
        ) AS rn
        FROM categories WHERE type_id IS NOT NULL
    ) WHERE rn = 1
) AS c ON p.type_id = c.type_id
