-- One row per film (title key, release year): its latest reported figures.
SELECT title_key, release_year, title, genre, director, release_date, production_budget, us_box_office,
    global_box_office, opening_day_sales, first_week_us_sales, imdb_rating, rotten_tomatoes_score,
    reported_at, landed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY title_key, release_year
        ORDER BY reported_at DESC, landed_at DESC, global_box_office DESC, title, genre, director NULLS FIRST,
            release_date NULLS FIRST, production_budget, us_box_office, opening_day_sales, first_week_us_sales,
            imdb_rating NULLS FIRST, rotten_tomatoes_score NULLS FIRST) AS rn
    FROM typed_film_rows
)
WHERE rn = 1
