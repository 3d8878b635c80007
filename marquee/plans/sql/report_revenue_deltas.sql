-- Revenue gained between successive reports of each film.
SELECT title_key, release_year, reported_at, global_box_office,
    lag(global_box_office) OVER w AS previous_global,
    global_box_office - lag(global_box_office) OVER w AS delta
FROM (
    SELECT title_key, release_year, reported_at, max(global_box_office) AS global_box_office
    FROM typed_film_rows
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY title_key, release_year ORDER BY reported_at)
