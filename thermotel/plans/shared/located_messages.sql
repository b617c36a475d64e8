-- Each message of the feed once.
SELECT m.*, p.geohash,
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS reading_date,
       coalesce(p.geohash IS NOT NULL AND reading_date IS NOT NULL AND avg_tmpr_c BETWEEN -90 AND 60, false)
           AS is_usable
FROM (SELECT DISTINCT * FROM weather_feed) m
LEFT JOIN point_cells p ON p.lat = m.lat AND p.lng = m.lng
