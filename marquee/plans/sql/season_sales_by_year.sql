-- Season revenue per release year.
SELECT release_year, temporada, sum(global_box_office) AS revenue_total,
    avg(global_box_office) AS revenue_promedio, count(*) AS peliculas
FROM dated_films
GROUP BY ALL
