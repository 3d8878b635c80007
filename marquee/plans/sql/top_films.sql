-- The 100 highest-grossing clean rows; ties by title, genre, year.
SELECT title, genre, release_year, global_box_office
FROM clean_films
ORDER BY global_box_office DESC, title, genre, release_year
LIMIT 100
