WITH means AS (
    SELECT geohash, reading_date, avg(avg_tmpr_c) AS mean_c FROM located_messages WHERE is_usable GROUP BY ALL
)
SELECT id, today.reading_date, geohash, today.mean_c, yesterday.mean_c AS previous_c
FROM hotel_positions
JOIN means today USING (geohash)
JOIN means yesterday USING (geohash)
WHERE yesterday.reading_date = today.reading_date - 1 AND round(today.mean_c, 6) < 0 AND round(yesterday.mean_c, 6) >= 0
