SELECT geohash, count(*) AS readings, (sum(count(*)) OVER ())::BIGINT AS total
FROM located_readings
WHERE geohash IS NOT NULL
GROUP BY geohash
QUALIFY readings * 1000 >= total
