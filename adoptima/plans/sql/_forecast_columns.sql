    greatest(coalesce(search_and_catalog_position_yesterday, 0.0)
             - (p - coalesce(advertising_pressure_yesterday, 0.0)) * position_slope, 1.0) AS expected_position,
    greatest(greatest(coalesce(impressions_yesterday, 0.0), 1.0)
             * (1.0 + greatest(p, 0.0) / 180.0)
             * (1.0 + greatest(100.0 - expected_position, 0.0) / 250.0), 0.0) AS expected_impressions,
    (coalesce(cr1_avg15, 0.0) + coalesce(cr1_avg5, 0.0) + coalesce(cr1_yesterday, 0.0) + coalesce(cr1, 0.0))
        AS cr1_sum,
    (CASE WHEN cr1_avg15 IS NULL THEN 0 ELSE 1 END + CASE WHEN cr1_avg5 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN cr1_yesterday IS NULL THEN 0 ELSE 1 END + CASE WHEN cr1 IS NULL THEN 0 ELSE 1 END) AS cr1_n,
    least(greatest(CASE WHEN cr1_n > 0 THEN cr1_sum / cr1_n ELSE 0.0 END, 0.0), 1.0) AS cr1_base,
    (coalesce(cr2_avg15, 0.0) + coalesce(cr2_avg5, 0.0) + coalesce(cr2_yesterday, 0.0) + coalesce(cr2, 0.0))
        AS cr2_sum,
    (CASE WHEN cr2_avg15 IS NULL THEN 0 ELSE 1 END + CASE WHEN cr2_avg5 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN cr2_yesterday IS NULL THEN 0 ELSE 1 END + CASE WHEN cr2 IS NULL THEN 0 ELSE 1 END) AS cr2_n,
    least(greatest(CASE WHEN cr2_n > 0 THEN cr2_sum / cr2_n ELSE 0.0 END, 0.0), 1.0) AS cr2_base,
    least(greatest(cr1_base + p * cr1_slope, 0.0), 1.0) AS expected_cr1,
    least(greatest(cr2_base - p * 0.00005, 0.0), 1.0) AS expected_cr2,
    greatest(expected_impressions * expected_cr1 * expected_cr2, 0.0) AS expected_orders,
    expected_orders * coalesce(product_price, 0.0)
        * CASE WHEN redemption_override IS NOT NULL THEN redemption_override
               WHEN coalesce(redemption_prct, 0.0) = 0 THEN 1.0 ELSE redemption_prct END AS revenue_after_redemption,
    revenue_after_redemption - revenue_after_redemption * p / 100
        - expected_orders * (CASE WHEN coalesce(unit_cost_price, 0.0) > 0 THEN unit_cost_price
                                  ELSE coalesce(product_price, 0.0) - coalesce(unit_margin, 0.0) END
                             + coalesce(fixed_cost_override, base_fixed_cost_per_unit, 0.0)) AS expected_profit
