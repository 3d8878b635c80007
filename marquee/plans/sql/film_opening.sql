-- Opening-day share of US revenue per clean row, with its class.
SELECT title, genre, release_year, opening_day_sales, us_box_office, ratio_arranque, tipo_arranque
FROM opening_classes
