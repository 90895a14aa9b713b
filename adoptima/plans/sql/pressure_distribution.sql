-- Share of ad SKU-days per pressure bucket within each top-level category.
WITH rows AS (
    SELECT c.category_1_name,
           CASE WHEN a.advertising_pressure_today <= 0 THEN '0'
                WHEN a.advertising_pressure_today <= 5 THEN '1-5'
                WHEN a.advertising_pressure_today <= 10 THEN '6-10'
                WHEN a.advertising_pressure_today <= 20 THEN '11-20'
                WHEN a.advertising_pressure_today <= 50 THEN '21-50'
                WHEN a.advertising_pressure_today <= 100 THEN '51-100'
                ELSE '>100' END AS bucket
    FROM @extract_advertising@ AS a
    LEFT JOIN @extract_categories@ AS c ON a.customer_key = c.customer_key AND a.sku = c.sku
), counts AS (SELECT category_1_name, bucket, count(*) AS sku_days FROM rows GROUP BY ALL)
SELECT category_1_name, bucket, sku_days,
       sku_days / sum(sku_days) OVER (PARTITION BY category_1_name) AS share
FROM counts
