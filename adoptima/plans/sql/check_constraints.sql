-- Violations of every declared not-null, primary-key and unique rule.
SELECT 'categories' AS table_name, 'not_null' AS rule, 'type_id' AS columns, count(*) FILTER (WHERE type_id IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'not_null' AS rule, 'category_1_name' AS columns, count(*) FILTER (WHERE category_1_name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'not_null' AS rule, 'category_2_name' AS columns, count(*) FILTER (WHERE category_2_name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'not_null' AS rule, 'type_name' AS columns, count(*) FILTER (WHERE type_name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories', 'primary_key', 'type_id', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT type_id, count(*) AS n, bool_or(type_id IS NULL) AS has_null FROM categories GROUP BY type_id)
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'sku' AS columns, count(*) FILTER (WHERE sku IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'offer_id' AS columns, count(*) FILTER (WHERE offer_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'type_id' AS columns, count(*) FILTER (WHERE type_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM products
UNION ALL
SELECT 'products', 'primary_key', 'sku', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT sku, count(*) AS n, bool_or(sku IS NULL) AS has_null FROM products GROUP BY sku)
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'models_sku' AS columns, count(*) FILTER (WHERE models_sku IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'date_period' AS columns, count(*) FILTER (WHERE date_period IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'expences' AS columns, count(*) FILTER (WHERE expences IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'revenue' AS columns, count(*) FILTER (WHERE revenue IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'date_load' AS columns, count(*) FILTER (WHERE date_load IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'ad_stats' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM ad_stats
UNION ALL
SELECT 'prices' AS table_name, 'not_null' AS rule, 'product_id' AS columns, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM prices
UNION ALL
SELECT 'prices' AS table_name, 'not_null' AS rule, 'offer_id' AS columns, count(*) FILTER (WHERE offer_id IS NULL) AS violations FROM prices
UNION ALL
SELECT 'prices' AS table_name, 'not_null' AS rule, 'price' AS columns, count(*) FILTER (WHERE price IS NULL) AS violations FROM prices
UNION ALL
SELECT 'prices' AS table_name, 'not_null' AS rule, 'created_at' AS columns, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM prices
UNION ALL
SELECT 'prices' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM prices
UNION ALL
SELECT 'costs' AS table_name, 'not_null' AS rule, 'marketplace_product_id' AS columns, count(*) FILTER (WHERE marketplace_product_id IS NULL) AS violations FROM costs
UNION ALL
SELECT 'costs' AS table_name, 'not_null' AS rule, 'sku' AS columns, count(*) FILTER (WHERE sku IS NULL) AS violations FROM costs
UNION ALL
SELECT 'costs' AS table_name, 'not_null' AS rule, 'self_cost' AS columns, count(*) FILTER (WHERE self_cost IS NULL) AS violations FROM costs
UNION ALL
SELECT 'costs' AS table_name, 'not_null' AS rule, 'date_load' AS columns, count(*) FILTER (WHERE date_load IS NULL) AS violations FROM costs
UNION ALL
SELECT 'costs' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM costs
UNION ALL
SELECT 'sellers' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'not_null' AS rule, 'project_index' AS columns, count(*) FILTER (WHERE project_index IS NULL) AS violations FROM sellers
UNION ALL
SELECT 'sellers', 'primary_key', 'customer_key', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT customer_key, count(*) AS n, bool_or(customer_key IS NULL) AS has_null FROM sellers GROUP BY customer_key)
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'id' AS columns, count(*) FILTER (WHERE id IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'date_load' AS columns, count(*) FILTER (WHERE date_load IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'customer_key' AS columns, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'company_name' AS columns, count(*) FILTER (WHERE company_name IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'name' AS columns, count(*) FILTER (WHERE name IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'sku' AS columns, count(*) FILTER (WHERE sku IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'date_period' AS columns, count(*) FILTER (WHERE date_period IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'revenue' AS columns, count(*) FILTER (WHERE revenue IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'ordered_units' AS columns, count(*) FILTER (WHERE ordered_units IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'position_category' AS columns, count(*) FILTER (WHERE position_category IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'hits_view' AS columns, count(*) FILTER (WHERE hits_view IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'hits_view_pdp' AS columns, count(*) FILTER (WHERE hits_view_pdp IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'hits_view_search' AS columns, count(*) FILTER (WHERE hits_view_search IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'hits_tocart' AS columns, count(*) FILTER (WHERE hits_tocart IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'hits_tocart_pdp' AS columns, count(*) FILTER (WHERE hits_tocart_pdp IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'session_view' AS columns, count(*) FILTER (WHERE session_view IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'session_view_pdp' AS columns, count(*) FILTER (WHERE session_view_pdp IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'session_view_search' AS columns, count(*) FILTER (WHERE session_view_search IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'conv_tocart' AS columns, count(*) FILTER (WHERE conv_tocart IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'conv_tocart_pdp' AS columns, count(*) FILTER (WHERE conv_tocart_pdp IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel' AS table_name, 'not_null' AS rule, 'conv_tocart_search' AS columns, count(*) FILTER (WHERE conv_tocart_search IS NULL) AS violations FROM sales_funnel
UNION ALL
SELECT 'sales_funnel', 'primary_key', 'id', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT id, count(*) AS n, bool_or(id IS NULL) AS has_null FROM sales_funnel GROUP BY id)
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'id' AS columns, count(*) FILTER (WHERE id IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'stats_date' AS columns, count(*) FILTER (WHERE stats_date IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'sku' AS columns, count(*) FILTER (WHERE sku IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'current_pressure' AS columns, count(*) FILTER (WHERE current_pressure IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'optimal_pressure' AS columns, count(*) FILTER (WHERE optimal_pressure IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_position' AS columns, count(*) FILTER (WHERE expected_position IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_impressions' AS columns, count(*) FILTER (WHERE expected_impressions IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_cr1' AS columns, count(*) FILTER (WHERE expected_cr1 IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_cr2' AS columns, count(*) FILTER (WHERE expected_cr2 IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_orders' AS columns, count(*) FILTER (WHERE expected_orders IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'expected_profit' AS columns, count(*) FILTER (WHERE expected_profit IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'created_at' AS columns, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM recommendations
UNION ALL
SELECT 'recommendations', 'primary_key', 'id', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT id, count(*) AS n, bool_or(id IS NULL) AS has_null FROM recommendations GROUP BY id)
UNION ALL
SELECT 'recommendations', 'unique', 'stats_date,sku', coalesce(sum(CASE WHEN has_null OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT stats_date, sku, count(*) AS n, bool_or(stats_date IS NULL OR sku IS NULL) AS has_null FROM recommendations GROUP BY stats_date, sku)
