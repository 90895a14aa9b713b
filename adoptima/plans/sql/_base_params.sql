-- The fixed response and cost coefficients (null overrides keep each row's own value).
SELECT CAST(0.85 AS DOUBLE) AS position_slope, CAST(0.00035 AS DOUBLE) AS cr1_slope,
       CAST(NULL AS DOUBLE) AS fixed_cost_override, CAST(NULL AS DOUBLE) AS redemption_override
