SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_key, models_sku, date_period
        ORDER BY date_load DESC, expences ASC, revenue ASC
    ) AS rn
    FROM ad_stats WHERE revenue > 0
) WHERE rn = 1
