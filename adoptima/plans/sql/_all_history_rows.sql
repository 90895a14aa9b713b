-- Every daily row with its history features.
SELECT d.*, h.* EXCLUDE (customer_key, sku, stats_date)
FROM @daily_metrics@ AS d
JOIN @history_features@ AS h
  ON d.customer_key IS NOT DISTINCT FROM h.customer_key AND d.sku = h.sku AND d.stats_date = h.stats_date
