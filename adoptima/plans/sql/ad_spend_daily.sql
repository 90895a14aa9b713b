-- Daily spend and attributed revenue per seller over the loads in force.
SELECT customer_key, date_period, count(*) AS skus,
       CAST(sum(expences) AS DECIMAL(28, 4)) AS spend, CAST(sum(revenue) AS DECIMAL(28, 4)) AS revenue,
       CAST(sum(expences) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS spend_share
FROM @_ad_loads_in_force@
GROUP BY customer_key, date_period
