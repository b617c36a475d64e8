SELECT year, month, day, left(full_hash, 5) AS geohash, avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM located_readings
GROUP BY ALL
