-- Reports that landed after a newer report of the same film had landed.
SELECT r.source_file, r.landed_at, r.reported_at, r.title_key, r.release_year, r.global_box_office,
    (SELECT max(o.reported_at) FROM typed_film_rows o
     WHERE o.title_key = r.title_key AND o.release_year = r.release_year AND o.landed_at < r.landed_at
    ) AS newer_reported_at
FROM typed_film_rows r
WHERE EXISTS (
    SELECT 1 FROM typed_film_rows o
    WHERE o.title_key = r.title_key AND o.release_year = r.release_year
        AND o.landed_at < r.landed_at AND o.reported_at > r.reported_at
)
