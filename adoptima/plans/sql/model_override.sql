-- Scenario forecasts with position = 40 - 0.5 p (no floor) and CR1 = 0.02 (1 + p / 10) clipped.
SELECT customer_key, sku, candidate_pressure, stats_date, m_position AS expected_position,
       m_impressions AS expected_impressions, m_cr1 AS expected_cr1, expected_cr2,
       greatest(m_impressions * m_cr1 * expected_cr2, 0.0) AS expected_orders
FROM (
    SELECT *,
           40.0 + (-0.5) * p AS m_position,
           greatest(greatest(coalesce(impressions_yesterday, 0.0), 1.0)
                    * (1.0 + greatest(p, 0.0) / 180.0)
                    * (1.0 + greatest(100.0 - m_position, 0.0) / 250.0), 0.0) AS m_impressions,
           least(greatest(0.02 * (1 + p / 10.0), 0.0), 1.0) AS m_cr1
    FROM @_scenario_forecasts@
)
