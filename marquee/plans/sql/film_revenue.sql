-- Per-film revenue and ROI over clean rows with a positive budget.
SELECT title, release_year, genre, global_box_office, us_box_office, production_budget,
    (global_box_office - production_budget) / production_budget AS roi
FROM clean_films
WHERE production_budget > 0
