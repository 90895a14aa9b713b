-- The mart grouped by its 11 keys (nulls group together) after clipping the rates.
WITH clipped AS (
    SELECT * REPLACE (
        CASE WHEN cr1 < 0 THEN 0.0 WHEN cr1 > 1 THEN 1.0 ELSE cr1 END AS cr1,
        CASE WHEN cr2 < 0 THEN 0.0 WHEN cr2 > 1 THEN 1.0 ELSE cr2 END AS cr2,
        CASE WHEN redemption_prct < 0 THEN 0.0 WHEN redemption_prct > 1 THEN 1.0 ELSE redemption_prct END
            AS redemption_prct
    )
    FROM @feature_mart@
)
SELECT
    sku, stats_date, category_1_name, category_2_name, type_name, product, model, offer_id,
    project_index, customer_key, company_name,
    max(id) AS id,
    max(created_at) AS created_at,
    coalesce(sum(added_to_cart_total), 0.0) AS added_to_cart_total,
    coalesce(sum(units_ordered), 0.0) AS units_ordered,
    coalesce(sum(unique_visitors_product_page), 0.0) AS unique_visitors_product_page,
    coalesce(sum(search_and_catalog_impressions), 0.0) AS search_and_catalog_impressions,
    coalesce(sum(added_to_cart_from_product_page), 0.0) AS added_to_cart_from_product_page,
    coalesce(sum(ordered_amount), 0.0) AS ordered_amount,
    avg(search_and_catalog_position) AS search_and_catalog_position,
    avg(price_elasticity_conversion_views_to_order) AS price_elasticity_conversion_views_to_order,
    max(advertising_budget_today) AS advertising_budget_today,
    max(advertising_pressure_today) AS advertising_pressure_today,
    max(product_price) AS product_price,
    max(morning_price_unchanged) AS morning_price_unchanged,
    max(unit_cost_price) AS unit_cost_price,
    max(base_fixed_cost_per_unit) AS base_fixed_cost_per_unit,
    max(redemption_prct) AS redemption_prct,
    max(unit_margin) AS unit_margin,
    max(cr1) AS cr1,
    max(cr2) AS cr2
FROM clipped
GROUP BY ALL
