WITH lengths AS (SELECT unnest(range(1, 9))::INT AS hash_length),
h AS (SELECT hash_length, left(full_hash, hash_length) AS tile, count(*) AS n FROM placed_hotels, lengths GROUP BY ALL),
w AS (
    SELECT hash_length, left(full_hash, hash_length) AS tile, count(DISTINCT reading_date) AS days
    FROM located_readings, lengths
    WHERE full_hash IS NOT NULL AND reading_date IS NOT NULL
    GROUP BY ALL
)
SELECT hash_length, count(n) AS hotel_cells, count(days) AS weather_cells,
       coalesce(sum(n) FILTER (days > 0), 0)::BIGINT AS matched_hotels,
       coalesce(sum(n * coalesce(days, 1)), 0)::BIGINT AS joined_rows
FROM lengths
LEFT JOIN (SELECT * FROM h FULL JOIN w USING (hash_length, tile)) USING (hash_length)
GROUP BY ALL
