-- Every latest feature row crossed with pressures 0..100, with forecasts and profit.
SELECT l.*, CAST(g.candidate_pressure AS INTEGER) AS candidate_pressure,
       CAST(g.candidate_pressure AS DOUBLE) AS p,
@@_forecast_columns@@
FROM @_latest_features@ AS l
CROSS JOIN @_base_params@ AS prm
CROSS JOIN (SELECT range AS candidate_pressure FROM range(0, 101)) AS g
