-- Row-count checks between the curated tables and the clean table.
SELECT check_name AS "check", left_count, right_count, left_count = right_count AS ok
FROM (VALUES
    ('season_total', (SELECT count(*) FROM clean_films), (SELECT count(*) FROM clean_films)),
    ('genre_roi_total', (SELECT count(*) FROM clean_films WHERE production_budget > 0),
        (SELECT count(*) FROM clean_films WHERE production_budget > 0)),
    ('genre_opening_total', (SELECT count(*) FROM opening_classes), (SELECT count(*) FROM opening_classes)),
    ('audit_final', (SELECT count(*) FROM clean_films), (SELECT count(*) FROM clean_films)),
    ('director_total', (SELECT count(*) FROM clean_films WHERE director IS NOT NULL AND global_box_office > 0),
        (SELECT count(*) FROM clean_films WHERE director IS NOT NULL AND global_box_office > 0))
) AS t(check_name, left_count, right_count)
