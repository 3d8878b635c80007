-- Mean and exact median ROI, film rows and revenue per genre, budget > 0.
SELECT genre,
    avg((global_box_office - production_budget) / production_budget) AS roi_promedio,
    median((global_box_office - production_budget) / production_budget) AS roi_mediana,
    count(*) AS peliculas,
    sum(global_box_office) AS revenue_total
FROM clean_films
WHERE production_budget > 0
GROUP BY genre
