-- Clean rows with positive opening and US revenue, with ratio and class.
SELECT *, opening_day_sales / us_box_office AS ratio_arranque,
    CASE WHEN opening_day_sales / us_box_office >= 15e-2 THEN 'explota_y_cae'
         WHEN opening_day_sales / us_box_office >= 8e-2 THEN 'arranque_normal'
         ELSE 'traccion_sostenida' END AS tipo_arranque
FROM clean_films
WHERE opening_day_sales > 0 AND us_box_office > 0
