-- Per category: least-squares line of CR1 on today's pressure.
SELECT category_1_name, category_2_name, type_name, count(*) AS rows,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(cr1, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(cr1, x) END AS intercept
FROM (SELECT *, CAST(advertising_pressure_today AS DOUBLE) AS x FROM @_all_history_rows@ WHERE cr1 IS NOT NULL)
GROUP BY ALL
