SELECT w.*, p.* EXCLUDE (lat, lng),
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS reading_date
FROM weather w
LEFT JOIN point_cells p ON p.lat = w.lat AND p.lng = w.lng
