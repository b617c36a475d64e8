WITH tiles AS (
    SELECT unnest([geohash, left(geohash, 3), left(geohash, 2)]) AS prefix, reading_date, avg_tmpr_c
    FROM usable_readings
), means AS (SELECT prefix, reading_date, count(*) AS readings, avg(avg_tmpr_c) AS mean_c FROM tiles GROUP BY ALL)
SELECT id, reading_date, prefix, readings, mean_c
FROM hotel_positions
JOIN means ON left(geohash, 2) = left(prefix, 2) AND starts_with(geohash, prefix)
QUALIFY row_number() OVER (PARTITION BY id, reading_date ORDER BY length(prefix) DESC) = 1
