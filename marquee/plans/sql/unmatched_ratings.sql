-- Clean ratings rows that match no clean film row.
SELECT title, rating, year, category
FROM clean_ratings r
WHERE NOT EXISTS (
    SELECT 1 FROM clean_films f
    WHERE lower(trim(nfc_normalize(f.title))) = lower(trim(nfc_normalize(r.title))) AND f.release_year = r.year
)
