-- Cleaned sales left-joined (always on customer_key too) with product names, the first
-- price, unit costs (one mart row per cost article) and the advertising day.
SELECT
    s.sku, s.stats_date, c.category_1_name, c.category_2_name, c.type_name, s.product, s.model,
    c.offer_id, s.project_index, s.customer_key, s.company_name, s.id, s.created_at,
    CAST(s.added_to_cart_total AS DOUBLE) AS added_to_cart_total,
    CAST(s.units_ordered AS DOUBLE) AS units_ordered,
    CAST(s.unique_visitors_product_page AS DOUBLE) AS unique_visitors_product_page,
    CAST(s.search_and_catalog_impressions AS DOUBLE) AS search_and_catalog_impressions,
    CAST(s.added_to_cart_from_product_page AS DOUBLE) AS added_to_cart_from_product_page,
    CAST(s.ordered_amount AS DOUBLE) AS ordered_amount,
    CAST(s.search_and_catalog_position AS DOUBLE) AS search_and_catalog_position,
    CAST(p.price_elasticity_conversion_views_to_order AS DOUBLE) AS price_elasticity_conversion_views_to_order,
    coalesce(a.advertising_budget_today, 0.0) AS advertising_budget_today,
    coalesce(CAST(a.advertising_pressure_today AS DOUBLE), 0.0) AS advertising_pressure_today,
    s.product_price,
    CAST(p.morning_price_unchanged AS DOUBLE) AS morning_price_unchanged,
    CAST(u.unit_cost_price AS DOUBLE) AS unit_cost_price,
    0.5 AS base_fixed_cost_per_unit,
    CAST(s.redemption_prct AS DOUBLE) AS redemption_prct,
    CAST(s.unit_margin AS DOUBLE) AS unit_margin,
    CAST(s.cr1 AS DOUBLE) AS cr1,
    s.cr2
FROM @extract_sales@ AS s
LEFT JOIN @extract_advertising@ AS a
    ON s.customer_key = a.customer_key AND s.sku = a.sku AND s.stats_date = a.stats_date
LEFT JOIN @extract_categories@ AS c ON s.customer_key = c.customer_key AND s.sku = c.sku
LEFT JOIN @extract_prices@ AS p ON s.customer_key = p.customer_key AND s.sku = p.sku
LEFT JOIN @extract_unit_cost@ AS u ON s.customer_key = u.customer_key AND s.sku = u.sku
