-- Mean of units_ordered over d-7 .. d-1 (values present only), else the day's own value.
WITH daily AS (SELECT * FROM @daily_metrics@)
SELECT d.customer_key, d.sku, d.stats_date, d.units_ordered,
       coalesce(avg(w.units_ordered), d.units_ordered) AS units_ordered_avg7
FROM daily AS d
LEFT JOIN daily AS w
    ON w.customer_key = d.customer_key AND w.sku = d.sku
   AND w.stats_date BETWEEN d.stats_date - 7 AND d.stats_date - 1
GROUP BY d.customer_key, d.sku, d.stats_date, d.units_ordered, d.id, d.category_1_name,
         d.category_2_name, d.type_name, d.product, d.offer_id, d.project_index, d.company_name
