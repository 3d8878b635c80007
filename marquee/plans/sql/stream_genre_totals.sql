-- Rows, revenue and budget per genre of the clean film table.
SELECT genre, count(*) AS peliculas, sum(global_box_office) AS revenue_total, sum(production_budget) AS budget_total
FROM clean_films
GROUP BY genre
