-- One valid funnel row per seller, SKU and day (lowest position, then smallest id),
-- with exact half-away-from-zero rounding done on scaled integers.
WITH kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_key, sku, date_period ORDER BY position_category ASC, id ASC
        ) AS rn
        FROM sales_funnel
        WHERE position_category IS NOT NULL AND conv_tocart IS NOT NULL AND ordered_units > 0
    ) WHERE rn = 1
), register AS (
    SELECT customer_key, min(project_index) AS project_index FROM sellers GROUP BY customer_key
)
SELECT
    k.id,
    k.date_load AS created_at,
    r.project_index,
    k.customer_key,
    k.company_name,
    k.name AS product,
    CAST(NULL AS VARCHAR) AS model,
    k.sku,
    k.date_period AS stats_date,
    CAST(round(k.revenue, 0) AS BIGINT) AS ordered_amount,
    k.ordered_units AS units_ordered,
    CAST(round(k.position_category, 2) AS DECIMAL(12, 2)) AS search_and_catalog_position,
    k.hits_view AS impressions,
    k.hits_view_pdp AS pdp_impressions,
    k.hits_view_search AS search_and_catalog_impressions,
    k.hits_tocart AS added_to_cart_total,
    k.hits_tocart_pdp AS added_to_cart_from_product_page,
    k.session_view AS unique_visitors,
    k.session_view_pdp AS unique_visitors_product_page,
    k.session_view_search AS unique_visitors_search,
    CAST(round(k.conv_tocart * 0.01, 4) AS DECIMAL(12, 4)) AS cr1,
    CAST(round(k.conv_tocart_pdp * 0.01, 4) AS DECIMAL(12, 4)) AS cr1_pdp,
    CAST(round(k.conv_tocart_search * 0.01, 4) AS DECIMAL(12, 4)) AS cr1_search,
    CASE WHEN k.hits_tocart IS NOT NULL AND k.hits_tocart <> 0
         THEN least(1.0, greatest(0.0, CAST(k.ordered_units AS DOUBLE) / CAST(k.hits_tocart AS DOUBLE)))
         ELSE 0.0 END AS cr2,
    CASE WHEN k.hits_tocart_pdp IS NOT NULL AND k.hits_tocart_pdp <> 0
         THEN least(1.0, greatest(0.0, CAST(k.ordered_units AS DOUBLE) / CAST(k.hits_tocart_pdp AS DOUBLE)))
         ELSE 0.0 END AS cr2_pdp,
    CAST(k.revenue AS DOUBLE) / CAST(k.ordered_units AS DOUBLE) AS product_price,
    CAST(
        CAST(sign(k.revenue) * ((abs(CAST(k.revenue * 10000 AS HUGEINT)) + 100 * CAST(k.ordered_units AS HUGEINT))
             // (200 * CAST(k.ordered_units AS HUGEINT))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(17, 2)
    ) AS unit_margin,
    CAST(0.9 AS DECIMAL(10, 9)) AS redemption_prct
FROM kept AS k
LEFT JOIN register AS r ON k.customer_key = r.customer_key
