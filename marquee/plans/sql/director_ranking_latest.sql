-- Director ranking counting each film once, by its latest figures.
SELECT director, count(*) AS peliculas, avg(global_box_office) AS revenue_promedio,
    sum(global_box_office) AS revenue_total, avg(imdb_rating) AS rating_promedio,
    avg(global_box_office) * ln(1 + count(*)) AS score_ponderado
FROM latest_film_figures
WHERE director IS NOT NULL AND global_box_office > 0
GROUP BY director
