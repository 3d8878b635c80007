-- Feed rows, late rows and files per six-hour landing window.
SELECT time_bucket(INTERVAL 6 HOUR, landed_at) AS window_start, count(*) AS rows,
    count(*) FILTER (WHERE landed_at > reported_at + INTERVAL 7 DAY) AS late_rows,
    count(DISTINCT source_file) AS files
FROM film_feed
GROUP BY 1
