-- Film reports after cleaning steps 2 to 5 (no dedup), with the title key.
SELECT source_file, landed_at, reported_at, title, genre, director, release_year, release_date,
    production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales,
    imdb_rating, rotten_tomatoes_score, lower(trim(nfc_normalize(title))) AS title_key
FROM (
    SELECT source_file, landed_at, reported_at, title, genre, director, release_date,
        CASE WHEN NOT isnan(v[8]) AND v[8] > -2147483649 AND v[8] < 2147483648
            THEN CAST(trunc(v[8]) AS INTEGER) END AS release_year,
        CASE WHEN v[1] IS NULL OR isnan(v[1]) THEN 0.0 ELSE v[1] END AS production_budget,
        CASE WHEN v[2] IS NULL OR isnan(v[2]) THEN 0.0 ELSE v[2] END AS us_box_office,
        CASE WHEN v[3] IS NULL OR isnan(v[3]) THEN 0.0 ELSE v[3] END AS global_box_office,
        CASE WHEN v[4] IS NULL OR isnan(v[4]) THEN 0.0 ELSE v[4] END AS opening_day_sales,
        CASE WHEN v[5] IS NULL OR isnan(v[5]) THEN 0.0 ELSE v[5] END AS first_week_us_sales,
        v[6] AS imdb_rating, v[7] AS rotten_tomatoes_score
    FROM (
        SELECT source_file, landed_at, reported_at, nullif(title, '') AS title, nullif(genre, '') AS genre,
            nullif(director, '') AS director, nullif(release_date, '') AS release_date,
            list_transform(
                [production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales,
                 imdb_rating, rotten_tomatoes_score, release_year],
                lambda x: CASE
                    WHEN regexp_full_match(trim(nullif(x, '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN TRY_CAST(trim(x) AS DOUBLE)
                    WHEN lower(trim(x)) = 'nan' THEN CAST('NaN' AS DOUBLE)
                END) AS v
        FROM film_feed
        WHERE nullif(title, '') IS NOT NULL AND nullif(genre, '') IS NOT NULL
    )
)
WHERE release_year IS NOT NULL
