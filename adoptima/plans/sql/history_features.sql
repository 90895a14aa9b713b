-- 28 exact-date lags (self-joins; absent or null falls back to the day's own value) and
-- 6 trailing means over d-N .. d-1 (null or empty falls back to the day's own value).
WITH daily AS (SELECT * FROM @daily_metrics@)
SELECT d.customer_key, d.sku, d.stats_date,
    coalesce(l1.cr1, d.cr1) AS cr1_yesterday,
    coalesce(l1.cr2, d.cr2) AS cr2_yesterday,
    coalesce(l1.advertising_budget_today, d.advertising_budget_today) AS advertising_budget_yesterday,
    coalesce(l1.advertising_pressure_today, d.advertising_pressure_today) AS advertising_pressure_yesterday,
    coalesce(l1.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_yesterday,
    coalesce(l1.search_and_catalog_position, d.search_and_catalog_position) AS search_and_catalog_position_yesterday,
    coalesce(l1.added_to_cart_total, d.added_to_cart_total) AS added_to_cart_yesterday,
    coalesce(l2.cr1, d.cr1) AS cr1_m2,
    coalesce(l2.cr2, d.cr2) AS cr2_m2,
    coalesce(l2.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m2,
    coalesce(l9.cr1, d.cr1) AS cr1_m9,
    coalesce(l9.cr2, d.cr2) AS cr2_m9,
    coalesce(l9.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m9,
    coalesce(l10.cr1, d.cr1) AS cr1_m10,
    coalesce(l10.cr2, d.cr2) AS cr2_m10,
    coalesce(l10.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m10,
    coalesce(l11.cr1, d.cr1) AS cr1_m11,
    coalesce(l11.cr2, d.cr2) AS cr2_m11,
    coalesce(l11.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m11,
    coalesce(l12.cr1, d.cr1) AS cr1_m12,
    coalesce(l12.cr2, d.cr2) AS cr2_m12,
    coalesce(l12.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m12,
    coalesce(l13.cr1, d.cr1) AS cr1_m13,
    coalesce(l13.cr2, d.cr2) AS cr2_m13,
    coalesce(l13.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m13,
    coalesce(l14.cr1, d.cr1) AS cr1_m14,
    coalesce(l14.cr2, d.cr2) AS cr2_m14,
    coalesce(l14.search_and_catalog_impressions, d.search_and_catalog_impressions) AS impressions_m14,
    coalesce((SELECT avg(w.cr1) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 5 AND d.stats_date - 1), d.cr1) AS cr1_avg5,
    coalesce((SELECT avg(w.cr2) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 5 AND d.stats_date - 1), d.cr2) AS cr2_avg5,
    coalesce((SELECT avg(w.cr1) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 15 AND d.stats_date - 1), d.cr1) AS cr1_avg15,
    coalesce((SELECT avg(w.cr2) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 15 AND d.stats_date - 1), d.cr2) AS cr2_avg15,
    coalesce((SELECT avg(w.cr1) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 30 AND d.stats_date - 1), d.cr1) AS cr1_avg30,
    coalesce((SELECT avg(w.cr2) FROM daily AS w WHERE w.customer_key = d.customer_key AND w.sku = d.sku AND w.stats_date BETWEEN d.stats_date - 30 AND d.stats_date - 1), d.cr2) AS cr2_avg30
FROM daily AS d
LEFT JOIN daily AS l1 ON l1.customer_key = d.customer_key AND l1.sku = d.sku AND l1.stats_date = d.stats_date - 1
LEFT JOIN daily AS l2 ON l2.customer_key = d.customer_key AND l2.sku = d.sku AND l2.stats_date = d.stats_date - 2
LEFT JOIN daily AS l9 ON l9.customer_key = d.customer_key AND l9.sku = d.sku AND l9.stats_date = d.stats_date - 9
LEFT JOIN daily AS l10 ON l10.customer_key = d.customer_key AND l10.sku = d.sku AND l10.stats_date = d.stats_date - 10
LEFT JOIN daily AS l11 ON l11.customer_key = d.customer_key AND l11.sku = d.sku AND l11.stats_date = d.stats_date - 11
LEFT JOIN daily AS l12 ON l12.customer_key = d.customer_key AND l12.sku = d.sku AND l12.stats_date = d.stats_date - 12
LEFT JOIN daily AS l13 ON l13.customer_key = d.customer_key AND l13.sku = d.sku AND l13.stats_date = d.stats_date - 13
LEFT JOIN daily AS l14 ON l14.customer_key = d.customer_key AND l14.sku = d.sku AND l14.stats_date = d.stats_date - 14
