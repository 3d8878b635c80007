-- Clean rows whose readable release date lies in another year.
SELECT title, release_year, release_date, CAST(year(release_day) AS INTEGER) AS date_year
FROM dated_films
WHERE release_day IS NOT NULL AND year(release_day) <> release_year
