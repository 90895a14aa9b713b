-- How the rounded new batch differs from the stored table, per (stats_date, sku).
WITH batch AS (SELECT * FROM @prepare_for_storage@)
SELECT coalesce(b.stats_date, s.stats_date) AS stats_date, coalesce(b.sku, s.sku) AS sku,
       CASE WHEN s.id IS NULL AND s.sku IS NULL THEN 'new'
            WHEN b.sku IS NULL AND b.stats_date IS NULL THEN 'kept'
            WHEN b.offer_id IS DISTINCT FROM s.offer_id
              OR b.current_pressure IS DISTINCT FROM s.current_pressure
              OR b.optimal_pressure IS DISTINCT FROM s.optimal_pressure
              OR b.expected_position IS DISTINCT FROM s.expected_position
              OR b.expected_impressions IS DISTINCT FROM s.expected_impressions
              OR b.expected_cr1 IS DISTINCT FROM s.expected_cr1
              OR b.expected_cr2 IS DISTINCT FROM s.expected_cr2
              OR b.expected_orders IS DISTINCT FROM s.expected_orders
              OR b.expected_profit IS DISTINCT FROM s.expected_profit THEN 'changed'
            ELSE 'unchanged' END AS status,
       s.optimal_pressure AS old_optimal_pressure, b.optimal_pressure AS new_optimal_pressure
FROM batch AS b
FULL OUTER JOIN recommendations AS s ON b.stats_date = s.stats_date AND b.sku = s.sku
