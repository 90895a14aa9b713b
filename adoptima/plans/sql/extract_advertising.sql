-- Latest load with revenue > 0 per seller, SKU and day; pressure rounded exactly
-- (scaled integers), half away from zero.
WITH kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_key, models_sku, date_period
            ORDER BY date_load DESC, expences ASC, revenue ASC
        ) AS rn
        FROM ad_stats WHERE revenue > 0
    ) WHERE rn = 1
), scaled AS (
    SELECT *, CAST(expences * 10000 AS HUGEINT) AS e4, CAST(revenue * 10000 AS HUGEINT) AS r4 FROM kept
)
SELECT
    customer_key,
    models_sku AS sku,
    date_period AS stats_date,
    CAST(expences AS DOUBLE) / CAST(revenue AS DOUBLE) AS advertising_budget_today,
    CAST(sign(e4) * ((abs(e4) * 200 + r4) // (2 * r4)) AS BIGINT) AS advertising_pressure_today
FROM scaled
