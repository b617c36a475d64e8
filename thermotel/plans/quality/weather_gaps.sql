SELECT geohash, reading_date + 1 AS first_missing, next_date - 1 AS last_missing,
       (next_date - reading_date - 1)::INT AS days,
       (SELECT count(DISTINCT id) FROM placed_hotels h WHERE h.geohash = d.geohash) AS hotel_count
FROM (SELECT *, lead(reading_date) OVER (PARTITION BY geohash ORDER BY reading_date) AS next_date FROM daily_means) d
WHERE next_date - reading_date > 1
