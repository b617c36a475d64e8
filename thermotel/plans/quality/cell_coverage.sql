SELECT geohash, coalesce(h.n, 0) AS hotel_rows, coalesce(w.n, 0) AS readings, coalesce(w.places, 0) AS sites,
       coalesce(w.dates, 0) AS days, hotel_rows * greatest(days, 1) AS joined_rows,
       CASE WHEN w.n IS NULL THEN 'hotels_only' WHEN h.n IS NULL THEN 'weather_only' ELSE 'both' END AS kind
FROM (SELECT geohash, count(*) AS n FROM placed_hotels GROUP BY ALL) h
FULL JOIN (
    SELECT geohash, count(*) AS n, count(DISTINCT (lat, lng)) AS places, count(DISTINCT reading_date) AS dates
    FROM located_readings
    WHERE geohash IS NOT NULL
    GROUP BY ALL
) w USING (geohash)
