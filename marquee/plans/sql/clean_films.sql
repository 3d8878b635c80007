-- The clean film table in DuckDB SQL: the same six cleaning steps, used by
-- the tests as an independent statement of what clean_films returns.
WITH rows AS (
    SELECT DISTINCT
        nullif(title, '') AS title, nullif(genre, '') AS genre, nullif(director, '') AS director,
        nullif(release_year, '') AS release_year, nullif(release_date, '') AS release_date,
        nullif(production_budget, '') AS production_budget, nullif(us_box_office, '') AS us_box_office,
        nullif(global_box_office, '') AS global_box_office, nullif(opening_day_sales, '') AS opening_day_sales,
        nullif(first_week_us_sales, '') AS first_week_us_sales, nullif(imdb_rating, '') AS imdb_rating,
        nullif(rotten_tomatoes_score, '') AS rotten_tomatoes_score
    FROM film_feed
), parsed AS (
    SELECT *,
        list_transform(
            [production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales,
             imdb_rating, rotten_tomatoes_score, release_year],
            lambda x: CASE
                WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(trim(x) AS DOUBLE)
                WHEN lower(trim(x)) = 'nan' THEN CAST('NaN' AS DOUBLE)
            END) AS v
    FROM rows
    WHERE title IS NOT NULL AND genre IS NOT NULL
), typed AS (
    SELECT title, genre, director,
        CASE WHEN NOT isnan(v[8]) AND v[8] > -2147483649 AND v[8] < 2147483648
            THEN CAST(trunc(v[8]) AS INTEGER) END AS release_year,
        release_date,
        CASE WHEN v[1] IS NULL OR isnan(v[1]) THEN 0.0 ELSE v[1] END AS production_budget,
        CASE WHEN v[2] IS NULL OR isnan(v[2]) THEN 0.0 ELSE v[2] END AS us_box_office,
        CASE WHEN v[3] IS NULL OR isnan(v[3]) THEN 0.0 ELSE v[3] END AS global_box_office,
        CASE WHEN v[4] IS NULL OR isnan(v[4]) THEN 0.0 ELSE v[4] END AS opening_day_sales,
        CASE WHEN v[5] IS NULL OR isnan(v[5]) THEN 0.0 ELSE v[5] END AS first_week_us_sales,
        v[6] AS imdb_rating,
        v[7] AS rotten_tomatoes_score
    FROM parsed
)
SELECT *, CAST(release_year - release_year % 10 AS VARCHAR) || 's' AS release_decade
FROM typed
WHERE release_year IS NOT NULL
