SELECT lat, lng, geohash, reading_date, count(*) AS readings, avg(avg_tmpr_c) AS site_c,
       min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c
FROM usable_readings
GROUP BY ALL
