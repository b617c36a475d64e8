SELECT id, geohash, year(reading_date)::INT AS year, month(reading_date)::INT AS month, count(*) AS days,
       avg(d.mean_c) AS mean_c, min(d.mean_c) AS min_c, max(d.mean_c) AS max_c,
       count(*) FILTER (round(d.mean_c, 6) < 0) AS frost_days, count(*) FILTER (round(d.mean_c, 6) > 30) AS hot_days
FROM (SELECT DISTINCT id, geohash FROM hotels_prepared WHERE id IS NOT NULL)
JOIN daily_means d USING (geohash)
GROUP BY ALL
