-- The most profitable price change and pressure per SKU, chosen together.
WITH scored AS MATERIALIZED (
    SELECT s.*, c.price_change, 1 + c.price_change / 100.0::DOUBLE AS f,
           s.expected_impressions * least(1.0, s.expected_cr1 * s.expected_cr2
               * CASE WHEN c.price_change = 0 THEN 1.0
                      ELSE pow(1 + c.price_change / 100.0::DOUBLE, s.price_elasticity_conversion_views_to_order) END) AS orders,
           orders * coalesce(s.product_price, 0.0) * f
               * CASE WHEN coalesce(s.redemption_prct, 0.0) = 0 THEN 1.0 ELSE s.redemption_prct END AS paid,
           paid - paid * s.p / 100
               - orders * (CASE WHEN coalesce(s.unit_cost_price, 0.0) > 0 THEN s.unit_cost_price
                                ELSE coalesce(s.product_price, 0.0) - coalesce(s.unit_margin, 0.0) END
                           + coalesce(s.base_fixed_cost_per_unit, 0.0)) AS profit
    FROM @_scenario_forecasts@ AS s
    JOIN (SELECT CAST(range AS INTEGER) AS price_change FROM range(-40, 41, 5)) AS c
      ON c.price_change = 0 OR s.price_elasticity_conversion_views_to_order IS NOT NULL
)
SELECT customer_key, sku, stats_date, offer_id, product_price AS current_price, product_price * f AS optimal_price,
       price_change, candidate_pressure AS optimal_pressure, orders AS expected_orders, profit AS expected_profit,
       profit_at_current_price
FROM (
    SELECT *, max(CASE WHEN price_change = 0 THEN profit END) OVER (PARTITION BY customer_key, sku) AS profit_at_current_price,
           ROW_NUMBER() OVER (PARTITION BY customer_key, sku
                              ORDER BY round(profit, 6) DESC, abs(price_change), price_change, candidate_pressure) AS place
    FROM scored
) WHERE place = 1
