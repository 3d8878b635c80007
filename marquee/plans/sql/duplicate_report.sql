-- Per landed file: rows and extra exact copies of its lines.
SELECT source_file, min(landed_at) AS landed_at, sum(copies) AS rows, sum(copies) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS copies FROM film_feed GROUP BY ALL)
GROUP BY source_file
