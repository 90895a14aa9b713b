customer_key, stats_date, sku, offer_id, advertising_pressure_today AS current_pressure,
       candidate_pressure AS optimal_pressure, expected_position, expected_impressions,
       expected_cr1, expected_cr2, expected_orders, expected_profit
