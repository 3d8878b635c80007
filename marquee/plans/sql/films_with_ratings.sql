-- Every clean film row with its matching ratings count and mean rating.
SELECT f.title, f.genre, f.release_year, f.global_box_office, f.imdb_rating,
    coalesce(r.ratings_count, 0) AS ratings_count, r.rating_mean
FROM clean_films f
LEFT JOIN (
    SELECT lower(trim(nfc_normalize(title))) AS title_key, year, count(*) AS ratings_count,
        avg(rating) FILTER (WHERE NOT isnan(rating)) AS rating_mean
    FROM clean_ratings
    WHERE year IS NOT NULL
    GROUP BY ALL
) r ON r.title_key = lower(trim(nfc_normalize(f.title))) AND r.year = f.release_year
