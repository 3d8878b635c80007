-- Share of clean film rows per genre with at least one matching rating.
SELECT genre, count(*) AS rows, count(*) FILTER (WHERE matched) AS rated_rows,
    (count(*) FILTER (WHERE matched)) / count(*) AS coverage
FROM (
    SELECT f.genre, EXISTS (
        SELECT 1 FROM clean_ratings r
        WHERE lower(trim(nfc_normalize(r.title))) = lower(trim(nfc_normalize(f.title))) AND r.year = f.release_year
    ) AS matched
    FROM clean_films f
)
GROUP BY genre
