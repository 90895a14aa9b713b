-- Sales SKU-days with several rows and the id the cleaning keeps.
WITH valid AS (
    SELECT customer_key, sku, date_period, id, ROW_NUMBER() OVER (
        PARTITION BY customer_key, sku, date_period ORDER BY position_category, id) AS rn
    FROM sales_funnel
    WHERE position_category IS NOT NULL AND conv_tocart IS NOT NULL AND ordered_units > 0
)
SELECT f.customer_key, f.sku, f.date_period, count(*) AS rows,
       count(*) FILTER (WHERE f.position_category IS NOT NULL AND f.conv_tocart IS NOT NULL AND f.ordered_units > 0)
           AS valid_rows,
       count(DISTINCT f.position_category) AS distinct_positions,
       any_value(v.id) AS kept_id
FROM sales_funnel AS f
LEFT JOIN (SELECT * FROM valid WHERE rn = 1) AS v
  ON f.customer_key IS NOT DISTINCT FROM v.customer_key AND f.sku IS NOT DISTINCT FROM v.sku
 AND f.date_period IS NOT DISTINCT FROM v.date_period
GROUP BY f.customer_key, f.sku, f.date_period
HAVING count(*) > 1
