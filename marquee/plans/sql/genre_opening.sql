-- Clean rows per genre and opening class.
SELECT genre, tipo_arranque, count(*) AS peliculas
FROM opening_classes
GROUP BY ALL
