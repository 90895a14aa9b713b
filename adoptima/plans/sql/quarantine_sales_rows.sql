-- Sales rows the cleaning rejects, with the first failing reason.
SELECT id, customer_key, sku, date_period,
       CASE WHEN position_category IS NULL THEN 'position_missing'
            WHEN conv_tocart IS NULL THEN 'conversion_missing'
            ELSE 'no_units' END AS reason
FROM sales_funnel
WHERE position_category IS NULL OR conv_tocart IS NULL OR ordered_units IS NULL OR ordered_units <= 0
