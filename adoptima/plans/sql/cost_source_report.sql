-- Per seller, latest rows costed from a recorded unit cost versus from the margin.
SELECT customer_key, count(*) AS skus,
       count(*) FILTER (WHERE unit_cost_price > 0) AS unit_cost,
       count(*) - count(*) FILTER (WHERE unit_cost_price > 0) AS margin_fallback,
       count(*) FILTER (WHERE product_price IS NULL) AS no_price
FROM @_latest_features@
GROUP BY customer_key
