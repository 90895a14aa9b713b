-- The stored row with the latest stats_date per SKU.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY stats_date DESC) AS rn FROM recommendations
) WHERE rn = 1
