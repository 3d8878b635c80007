-- Per genre: films, mean and exact median of US gross over first-week US gross (latest figures).
SELECT genre, count(*) AS films, avg(us_box_office / first_week_us_sales) AS legs_promedio,
    median(us_box_office / first_week_us_sales) AS legs_mediana
FROM latest_film_figures
WHERE first_week_us_sales > 0 AND us_box_office > 0
GROUP BY genre
