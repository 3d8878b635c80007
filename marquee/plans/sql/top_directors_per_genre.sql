-- The ten best directors per genre by weighted revenue score.
SELECT genre, CAST(position AS INTEGER) AS position, director, peliculas, revenue_promedio, score_ponderado
FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score_ponderado DESC, director) AS position
    FROM (
        SELECT genre, director, count(*) AS peliculas, avg(global_box_office) AS revenue_promedio,
            avg(global_box_office) * ln(1 + count(*)) AS score_ponderado
        FROM clean_films
        WHERE director IS NOT NULL AND global_box_office > 0
        GROUP BY ALL
    )
)
WHERE position <= 10
