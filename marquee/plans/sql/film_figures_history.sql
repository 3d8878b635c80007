-- Each film's current figures over landing time, as versions with their periods.
SELECT title_key, release_year, valid_from,
    lead(valid_from) OVER (PARTITION BY title_key, release_year ORDER BY valid_from) AS valid_to,
    title, genre, director, production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales
FROM (
    WITH placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY title_key, release_year
            ORDER BY reported_at DESC, landed_at DESC, global_box_office DESC, title, genre, director NULLS FIRST,
                production_budget DESC, us_box_office DESC, opening_day_sales DESC, first_week_us_sales DESC) AS place
        FROM typed_film_rows
    ),
    led AS (
        SELECT DISTINCT title_key, release_year, landed_at AS valid_from, min(place) OVER (
            PARTITION BY title_key, release_year ORDER BY landed_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS place
        FROM placed
    ),
    figures AS (
        SELECT led.*, placed.* EXCLUDE (title_key, release_year, place),
            [title, genre, director, production_budget::VARCHAR, us_box_office::VARCHAR, global_box_office::VARCHAR,
             opening_day_sales::VARCHAR, first_week_us_sales::VARCHAR] AS shown
        FROM led JOIN placed USING (title_key, release_year, place)
    )
    SELECT *, lag(shown) OVER (PARTITION BY title_key, release_year ORDER BY valid_from) AS shown_before FROM figures
)
WHERE shown_before IS NULL OR shown IS DISTINCT FROM shown_before
