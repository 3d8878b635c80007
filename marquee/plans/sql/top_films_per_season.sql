-- The 100 highest-grossing clean rows within each release season.
SELECT temporada, CAST(season_rank AS INTEGER) AS season_rank, title, genre, release_year, global_box_office
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY temporada ORDER BY global_box_office DESC, title, genre, release_year) AS season_rank
    FROM dated_films
)
WHERE season_rank <= 100
