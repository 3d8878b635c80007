-- Clean film rows with their release day (NULL when the text names no day) and season.
SELECT *, CASE
        WHEN month(release_day) IN (12, 1, 2) THEN 'verano_uy'
        WHEN month(release_day) IN (3, 4, 5) THEN 'otono'
        WHEN month(release_day) IN (6, 7, 8) THEN 'invierno'
        WHEN month(release_day) IN (9, 10, 11) THEN 'primavera'
        ELSE 'sin_fecha' END AS temporada
FROM (
    SELECT * EXCLUDE (p), CASE WHEN p.y <> '' THEN TRY_CAST(
            p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-'
                || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') AS DATE) END AS release_day
    FROM (SELECT *, regexp_extract(trim(release_date), '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$',
                ['y', 'ym', 'm', 'md', 'd', 't']) AS p FROM clean_films)
)
