-- Ad SKU-days loaded with differing figures: the first load versus the one in force.
WITH groups AS (
    SELECT customer_key, models_sku, date_period, count(*) AS loads,
           count(DISTINCT (expences, revenue, date_load)) AS variants
    FROM ad_stats GROUP BY customer_key, models_sku, date_period
), firsts AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_key, models_sku, date_period ORDER BY date_load, expences, revenue) AS rn FROM ad_stats)
    WHERE rn = 1
), finals AS (SELECT * FROM @_ad_loads_in_force@)
SELECT g.customer_key, g.models_sku AS sku, g.date_period, g.loads,
       f.expences AS first_expences, f.revenue AS first_revenue,
       k.expences AS final_expences, k.revenue AS final_revenue,
       (k.expences IS NULL OR k.expences <> f.expences OR k.revenue <> f.revenue) AS changed
FROM groups AS g
JOIN firsts AS f ON g.customer_key = f.customer_key AND g.models_sku = f.models_sku AND g.date_period = f.date_period
LEFT JOIN finals AS k ON g.customer_key = k.customer_key AND g.models_sku = k.models_sku AND g.date_period = k.date_period
WHERE g.variants >= 2
