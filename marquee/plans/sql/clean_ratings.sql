-- The clean ratings table: dedup, require a title, type rating and year.
WITH rows AS (
    SELECT DISTINCT nullif(title, '') AS title, nullif(rating, '') AS rating, nullif(year, '') AS year,
        nullif(category, '') AS category
    FROM rating_feed
), parsed AS (
    SELECT title, category,
        list_transform([rating, year], lambda x: CASE
            WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(x) AS DOUBLE)
            WHEN lower(trim(x)) = 'nan' THEN CAST('NaN' AS DOUBLE)
        END) AS v
    FROM rows
    WHERE title IS NOT NULL
)
SELECT title, v[1] AS rating,
    CASE WHEN NOT isnan(v[2]) AND v[2] > -2147483649 AND v[2] < 2147483648
        THEN CAST(trunc(v[2]) AS INTEGER) END AS year,
    category
FROM parsed
