-- Revenue per southern-hemisphere release season over all clean rows.
SELECT temporada, sum(global_box_office) AS revenue_total, avg(global_box_office) AS revenue_promedio,
    count(*) AS peliculas
FROM dated_films
GROUP BY temporada
