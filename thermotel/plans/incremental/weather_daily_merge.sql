SELECT year, month, day, geohash, count(*) AS readings, avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM (
    SELECT year, month, day, geohash, avg_tmpr_f, avg_tmpr_c FROM located_readings
    UNION ALL
    SELECT year, month, day, geohash, avg_tmpr_f, avg_tmpr_c FROM located_messages
)
GROUP BY ALL
