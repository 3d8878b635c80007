-- Opening class per film from its latest figures.
SELECT title_key, release_year, title, genre, opening_day_sales, us_box_office,
    opening_day_sales / us_box_office AS ratio_arranque,
    CASE WHEN opening_day_sales / us_box_office >= 15e-2 THEN 'explota_y_cae'
         WHEN opening_day_sales / us_box_office >= 8e-2 THEN 'arranque_normal'
         ELSE 'traccion_sostenida' END AS tipo_arranque
FROM latest_film_figures
WHERE opening_day_sales > 0 AND us_box_office > 0
