-- Daily funnel totals per seller over the cleaned sales rows.
SELECT customer_key, stats_date, count(*) AS skus,
       CAST(sum(search_and_catalog_impressions) AS BIGINT) AS impressions,
       CAST(sum(added_to_cart_total) AS BIGINT) AS carts,
       CAST(sum(units_ordered) AS BIGINT) AS units,
       CAST(sum(ordered_amount) AS BIGINT) AS revenue,
       CASE WHEN sum(search_and_catalog_impressions) <> 0
            THEN CAST(sum(added_to_cart_total) AS DOUBLE) / CAST(sum(search_and_catalog_impressions) AS DOUBLE) END AS cart_rate,
       CASE WHEN sum(added_to_cart_total) <> 0
            THEN CAST(sum(units_ordered) AS DOUBLE) / CAST(sum(added_to_cart_total) AS DOUBLE) END AS order_rate
FROM @extract_sales@
GROUP BY customer_key, stats_date
