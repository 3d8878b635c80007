-- Clean rows with at least one negative money amount.
SELECT * FROM (
    SELECT title, release_year, production_budget, us_box_office, global_box_office, opening_day_sales,
        first_week_us_sales,
        CAST((production_budget < 0)::INTEGER + (us_box_office < 0)::INTEGER + (global_box_office < 0)::INTEGER
            + (opening_day_sales < 0)::INTEGER + (first_week_us_sales < 0)::INTEGER AS INTEGER) AS negative_columns
    FROM clean_films
)
WHERE negative_columns > 0
