WITH levels AS (
    SELECT n, 5 * n // 2 AS row_bits, 5 * n - row_bits AS column_bits, 180 / pow(2, row_bits) AS height,
           360 / pow(2, column_bits) AS width
    FROM (SELECT unnest([1, 2, 3, 4]) AS n)
)
SELECT left(geohash, n) AS tile, year, month, count(*) AS readings, avg(avg_tmpr_c) AS mean_c,
       min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c,
       (cell_row >> (10 - row_bits)) * height - 90 AS south,
       (cell_column >> (10 - column_bits)) * width - 180 AS west,
       ((cell_row >> (10 - row_bits)) + 1) * height - 90 AS north,
       ((cell_column >> (10 - column_bits)) + 1) * width - 180 AS east
FROM usable_readings, levels
GROUP BY ALL
