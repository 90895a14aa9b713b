-- Per seller: products to raise, lower or keep, and the expected gain.
SELECT u.customer_key, r.project_index, count(*) AS skus,
       count(*) FILTER (WHERE optimal_pressure > current_pressure) AS raise,
       count(*) FILTER (WHERE optimal_pressure < current_pressure) AS lower,
       count(*) FILTER (WHERE optimal_pressure = current_pressure) AS keep,
       sum(uplift) AS total_uplift, sum(optimal_profit) AS total_expected_profit,
       avg(CAST(optimal_pressure AS DOUBLE)) AS mean_optimal_pressure, avg(current_pressure) AS mean_current_pressure
FROM @profit_uplift@ AS u
LEFT JOIN (SELECT customer_key, min(project_index) AS project_index FROM sellers GROUP BY customer_key) AS r
  ON u.customer_key = r.customer_key
GROUP BY u.customer_key, r.project_index
