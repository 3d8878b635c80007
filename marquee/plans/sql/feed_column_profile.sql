-- Missing, empty, distinct and non-numeric values per raw film column.
SELECT column_name,
    count(*) FILTER (WHERE value IS NULL) AS nulls,
    count(*) FILTER (WHERE value = '') AS empties,
    count(DISTINCT value) AS distinct_values,
    CASE WHEN column_name IN ('title', 'genre', 'director', 'release_date') THEN NULL ELSE
        count(*) FILTER (WHERE value IS NOT NULL AND value <> ''
            AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND lower(trim(value)) <> 'nan') END AS non_numeric
FROM (
    SELECT 'title' AS column_name, title AS value FROM film_feed
    UNION ALL SELECT 'genre' AS column_name, genre AS value FROM film_feed
    UNION ALL SELECT 'director' AS column_name, director AS value FROM film_feed
    UNION ALL SELECT 'release_year' AS column_name, release_year AS value FROM film_feed
    UNION ALL SELECT 'release_date' AS column_name, release_date AS value FROM film_feed
    UNION ALL SELECT 'production_budget' AS column_name, production_budget AS value FROM film_feed
    UNION ALL SELECT 'us_box_office' AS column_name, us_box_office AS value FROM film_feed
    UNION ALL SELECT 'global_box_office' AS column_name, global_box_office AS value FROM film_feed
    UNION ALL SELECT 'opening_day_sales' AS column_name, opening_day_sales AS value FROM film_feed
    UNION ALL SELECT 'first_week_us_sales' AS column_name, first_week_us_sales AS value FROM film_feed
    UNION ALL SELECT 'imdb_rating' AS column_name, imdb_rating AS value FROM film_feed
    UNION ALL SELECT 'rotten_tomatoes_score' AS column_name, rotten_tomatoes_score AS value FROM film_feed
)
GROUP BY column_name
