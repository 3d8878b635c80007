-- Directors numbered by score, ties by name.
SELECT director, row_number() OVER (ORDER BY score_ponderado DESC, director) AS position, peliculas, score_ponderado
FROM (
    SELECT director, count(*) AS peliculas, avg(global_box_office) * ln(1 + count(*)) AS score_ponderado
    FROM clean_films
    WHERE director IS NOT NULL AND global_box_office > 0
    GROUP BY director
)
