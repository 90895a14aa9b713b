-- units_ordered on the row dated exactly 7 days earlier, else the day's own value.
WITH daily AS (SELECT * FROM @daily_metrics@)
SELECT d.customer_key, d.sku, d.stats_date, d.units_ordered,
       coalesce(l.units_ordered, d.units_ordered) AS units_ordered_lag7
FROM daily AS d
LEFT JOIN daily AS l
    ON l.customer_key = d.customer_key AND l.sku = d.sku AND l.stats_date = d.stats_date - 7
