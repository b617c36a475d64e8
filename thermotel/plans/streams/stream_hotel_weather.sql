SELECT h.* EXCLUDE (geohash), w.* EXCLUDE (geohash)
FROM hotels_prepared h
JOIN (
    SELECT geohash, year, month, day, avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
    FROM located_messages
    GROUP BY ALL
) w ON w.geohash = h.geohash
