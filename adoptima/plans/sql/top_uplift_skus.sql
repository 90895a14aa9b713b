-- The ten products per seller with the largest expected gain.
SELECT customer_key, CAST(place AS INTEGER) AS place, sku, current_pressure, optimal_pressure, uplift FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_key ORDER BY uplift DESC NULLS LAST, sku) AS place
    FROM @profit_uplift@
) WHERE place <= 10
