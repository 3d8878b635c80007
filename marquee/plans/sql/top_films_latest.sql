-- The 100 highest-grossing films, each once, by latest figures.
SELECT CAST(row_number() OVER (ORDER BY global_box_office DESC, title_key, release_year) AS INTEGER) AS position,
    title_key, release_year, title, genre, global_box_office
FROM latest_film_figures
ORDER BY global_box_office DESC, title_key, release_year
LIMIT 100
