-- Rows and mean opening ratio per release year and opening class.
SELECT release_year, tipo_arranque, count(*) AS peliculas, avg(ratio_arranque) AS ratio_promedio
FROM opening_classes
GROUP BY ALL
