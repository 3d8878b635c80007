-- Genre ROI counting each film once, by its latest figures.
SELECT genre, count(*) AS films,
    avg((global_box_office - production_budget) / production_budget) AS roi_promedio,
    median((global_box_office - production_budget) / production_budget) AS roi_mediana,
    sum(global_box_office) AS revenue_total
FROM latest_film_figures
WHERE production_budget > 0
GROUP BY genre
