-- Each day's forecast at the pressure actually used, next to what was observed.
SELECT customer_key, sku, stats_date, p AS pressure,
       expected_position, search_and_catalog_position AS actual_position,
       expected_impressions, search_and_catalog_impressions AS actual_impressions,
       expected_cr1, cr1 AS actual_cr1, expected_cr2, cr2 AS actual_cr2,
       expected_orders, units_ordered AS actual_orders
FROM (
    SELECT h.*, prm.*, CAST(h.advertising_pressure_today AS DOUBLE) AS p,
@@_forecast_columns@@
    FROM @_all_history_rows@ AS h
    CROSS JOIN @_base_params@ AS prm
)
