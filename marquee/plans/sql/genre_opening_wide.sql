-- Per genre, rows in each opening class side by side.
SELECT genre,
    count(*) FILTER (WHERE tipo_arranque = 'explota_y_cae') AS explota_y_cae,
    count(*) FILTER (WHERE tipo_arranque = 'arranque_normal') AS arranque_normal,
    count(*) FILTER (WHERE tipo_arranque = 'traccion_sostenida') AS traccion_sostenida,
    count(*) AS total
FROM opening_classes
GROUP BY genre
