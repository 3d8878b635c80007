-- Rows surviving each film cleaning stage.
SELECT * FROM (VALUES
    ('read', 1, (SELECT count(*) FROM film_feed)),
    ('deduplicated', 2, (SELECT count(*) FROM (
        SELECT DISTINCT nullif(title, ''), nullif(genre, ''), nullif(director, ''), nullif(release_year, ''),
            nullif(release_date, ''), nullif(production_budget, ''), nullif(us_box_office, ''),
            nullif(global_box_office, ''), nullif(opening_day_sales, ''), nullif(first_week_us_sales, ''),
            nullif(imdb_rating, ''), nullif(rotten_tomatoes_score, '') FROM film_feed))),
    ('title_genre_present', 3, (SELECT count(*) FROM (
        SELECT DISTINCT nullif(title, ''), nullif(genre, ''), nullif(director, ''), nullif(release_year, ''),
            nullif(release_date, ''), nullif(production_budget, ''), nullif(us_box_office, ''),
            nullif(global_box_office, ''), nullif(opening_day_sales, ''), nullif(first_week_us_sales, ''),
            nullif(imdb_rating, ''), nullif(rotten_tomatoes_score, '') FROM film_feed
        WHERE nullif(title, '') IS NOT NULL AND nullif(genre, '') IS NOT NULL))),
    ('year_valid', 4, (SELECT count(*) FROM clean_films))
) AS t(stage, stage_order, rows)
