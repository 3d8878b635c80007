-- Clean rows and distinct films (title key, year) per genre.
SELECT genre, count(*) AS rows, count(DISTINCT (lower(trim(nfc_normalize(title))), release_year)) AS films
FROM clean_films
GROUP BY genre
