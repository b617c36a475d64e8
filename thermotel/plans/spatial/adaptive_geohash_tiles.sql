WITH RECURSIVE tiles(tile, hotel_rows) AS (
    SELECT left(full_hash, 1), count(*) FROM placed_hotels GROUP BY ALL
    UNION ALL
    SELECT left(full_hash, length(tile) + 1), count(*)
    FROM tiles
    JOIN placed_hotels ON starts_with(full_hash, tile)
    WHERE hotel_rows > 50 AND length(tile) < 9
    GROUP BY ALL
)
SELECT * FROM tiles WHERE hotel_rows <= 50 OR length(tile) = 9
