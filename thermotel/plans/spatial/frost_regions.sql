WITH RECURSIVE frozen AS (
    SELECT * FROM daily_means WHERE round(mean_c, 6) < 0
), touching AS (
    SELECT a.reading_date, a.geohash, b.geohash AS other
    FROM frozen a, (VALUES (0, 1), (0, -1), (1, 0), (-1, 0)) step(north, east)
    JOIN frozen b ON b.reading_date = a.reading_date AND b.cell_row = a.cell_row + north
                 AND b.cell_column = (a.cell_column + east + 1024) % 1024
), reached(reading_date, origin, geohash) AS (
    SELECT reading_date, geohash, geohash FROM frozen
    UNION
    SELECT reading_date, origin, other FROM reached JOIN touching USING (reading_date, geohash) WHERE other > origin
), members AS (
    SELECT reading_date, geohash, min(origin) AS region_id FROM reached GROUP BY ALL
)
SELECT reading_date, region_id, count(DISTINCT geohash) AS cells, min(mean_c) AS min_c,
       count(DISTINCT id) AS hotel_count
FROM members
JOIN frozen USING (reading_date, geohash)
LEFT JOIN placed_hotels USING (geohash)
GROUP BY ALL
