-- Title keys written more than one way in the raw feed.
SELECT lower(trim(nfc_normalize(title))) AS title_key, count(DISTINCT title) AS spellings, count(*) AS rows
FROM film_feed
WHERE title IS NOT NULL AND title <> ''
GROUP BY 1
HAVING count(DISTINCT title) > 1
