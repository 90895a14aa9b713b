-- Products whose unit costs sit under several articles.
SELECT customer_key, sku, count(*) AS articles, min(unit_cost_price) AS min_cost, max(unit_cost_price) AS max_cost,
       list_sort(list(offer_id) FILTER (WHERE offer_id IS NOT NULL)) AS offers
FROM @extract_unit_cost@
GROUP BY customer_key, sku HAVING count(*) > 1
