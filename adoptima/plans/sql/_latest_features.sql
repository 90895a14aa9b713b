-- Each SKU's daily row on its own latest day, with its history features.
SELECT * FROM (
    SELECT d.*, h.* EXCLUDE (customer_key, sku, stats_date),
           ROW_NUMBER() OVER (PARTITION BY d.customer_key, d.sku ORDER BY d.stats_date DESC, d.id ASC) AS latest_rank
    FROM @daily_metrics@ AS d
    JOIN @history_features@ AS h
      ON d.customer_key IS NOT DISTINCT FROM h.customer_key AND d.sku = h.sku AND d.stats_date = h.stats_date
    WHERE d.sku IS NOT NULL
) WHERE latest_rank = 1
