-- Every ring is worked out for the whole globe, from all the rings before it.
WITH offsets AS (
    SELECT * FROM (SELECT unnest([-1, 0, 1]) AS north), (SELECT unnest([-1, 0, 1]) AS east)
), ring_0 AS MATERIALIZED (
    SELECT cell_row, cell_column, reading_date, 0 AS ring, mean_c FROM daily_means
), ring_1 AS MATERIALIZED (
    SELECT * FROM ring_0
    UNION ALL
    SELECT * FROM (
        SELECT cell_row + north AS cell_row, (cell_column + east + 1024) % 1024 AS cell_column, reading_date, 1,
               avg(mean_c)
        FROM ring_0, offsets
        GROUP BY 1, 2, 3
    ) ANTI JOIN ring_0 USING (cell_row, cell_column, reading_date)
    WHERE cell_row BETWEEN 0 AND 1023
), ring_2 AS MATERIALIZED (
    SELECT * FROM ring_1
    UNION ALL
    SELECT * FROM (
        SELECT cell_row + north AS cell_row, (cell_column + east + 1024) % 1024 AS cell_column, reading_date, 2,
               avg(mean_c)
        FROM ring_1, offsets
        GROUP BY 1, 2, 3
    ) ANTI JOIN ring_1 USING (cell_row, cell_column, reading_date)
    WHERE cell_row BETWEEN 0 AND 1023
), ring_3 AS MATERIALIZED (
    SELECT * FROM ring_2
    UNION ALL
    SELECT * FROM (
        SELECT cell_row + north AS cell_row, (cell_column + east + 1024) % 1024 AS cell_column, reading_date, 3,
               avg(mean_c)
        FROM ring_2, offsets
        GROUP BY 1, 2, 3
    ) ANTI JOIN ring_2 USING (cell_row, cell_column, reading_date)
    WHERE cell_row BETWEEN 0 AND 1023
), ring_4 AS MATERIALIZED (
    SELECT * FROM ring_3
    UNION ALL
    SELECT * FROM (
        SELECT cell_row + north AS cell_row, (cell_column + east + 1024) % 1024 AS cell_column, reading_date, 4,
               avg(mean_c)
        FROM ring_3, offsets
        GROUP BY 1, 2, 3
    ) ANTI JOIN ring_3 USING (cell_row, cell_column, reading_date)
    WHERE cell_row BETWEEN 0 AND 1023
)
SELECT geohash, reading_date, ring, mean_c
FROM ring_4
JOIN (SELECT DISTINCT geohash, cell_row, cell_column FROM placed_hotels) USING (cell_row, cell_column)
WHERE ring > 0
