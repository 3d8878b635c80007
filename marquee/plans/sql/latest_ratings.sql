-- One rating per (title key, year): the latest landed, then the larger rating.
SELECT title_key, year, title, rating, category, landed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY title_key, year
        ORDER BY landed_at DESC, CASE WHEN rating IS NULL OR isnan(rating) THEN 1 ELSE 0 END, rating DESC,
            category NULLS FIRST, title) AS rn
    FROM (
        SELECT lower(trim(nfc_normalize(nullif(title, '')))) AS title_key, nullif(title, '') AS title,
            nullif(category, '') AS category, landed_at,
            v[1] AS rating,
            CASE WHEN NOT isnan(v[2]) AND v[2] > -2147483649 AND v[2] < 2147483648
                THEN CAST(trunc(v[2]) AS INTEGER) END AS year
        FROM (
            SELECT *, list_transform([nullif(rating, ''), nullif(year, '')], lambda x: CASE
                WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(trim(x) AS DOUBLE)
                WHEN lower(trim(x)) = 'nan' THEN CAST('NaN' AS DOUBLE)
            END) AS v
            FROM rating_feed
            WHERE nullif(title, '') IS NOT NULL
        )
    )
)
WHERE rn = 1
