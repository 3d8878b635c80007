-- ROI and revenue per genre and release decade, budget > 0.
SELECT genre, release_decade, count(*) AS peliculas,
    avg((global_box_office - production_budget) / production_budget) AS roi_promedio,
    median((global_box_office - production_budget) / production_budget) AS roi_mediana,
    sum(global_box_office) AS revenue_total
FROM clean_films
WHERE production_budget > 0
GROUP BY ALL
