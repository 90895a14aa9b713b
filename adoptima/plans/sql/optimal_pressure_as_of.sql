-- The whole job over the rows loaded by 2026-04-01 00:00:00 (products, categories and
-- sellers whole): the loaded sources are shadowed by their filtered versions.
WITH sales_funnel AS (SELECT * FROM main.sales_funnel WHERE date_load <= TIMESTAMP '2026-04-01 00:00:00'),
ad_stats AS (SELECT * FROM main.ad_stats WHERE date_load <= TIMESTAMP '2026-04-01 00:00:00'),
prices AS (SELECT * FROM main.prices WHERE created_at <= TIMESTAMP '2026-04-01 00:00:00'),
costs AS (SELECT * FROM main.costs WHERE date_load <= TIMESTAMP '2026-04-01 00:00:00')
SELECT * FROM @best_pressure@
