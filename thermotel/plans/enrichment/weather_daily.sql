SELECT year, month, day, geohash, avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM located_readings
GROUP BY ALL
