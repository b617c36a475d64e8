SELECT id, h.geohash, count(reading_date) AS days_covered,
       (SELECT count(DISTINCT reading_date) FROM daily_means) - days_covered AS days_missing,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       CASE WHEN h.geohash IS NULL THEN 'no_position'
            WHEN count(reading_date) = 0 THEN 'no_weather'
            WHEN count(reading_date) < (SELECT count(DISTINCT reading_date) FROM daily_means) THEN 'partial'
            ELSE 'full' END AS status
FROM (SELECT DISTINCT id, geohash FROM hotels_prepared WHERE id IS NOT NULL) h
LEFT JOIN daily_means d ON d.geohash = h.geohash
GROUP BY id, h.geohash
