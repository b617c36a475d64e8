WITH steps AS (SELECT unnest([-1, 0, 1]) AS step)
SELECT id, reading_date, h.geohash, count(*)::INT AS cells, avg(mean_c) AS area_c,
       max(mean_c) FILTER (d.geohash = h.geohash) AS own_c
FROM hotel_positions h, steps north, steps east
JOIN daily_means d ON d.cell_row = h.cell_row + north.step AND d.cell_column = (h.cell_column + east.step + 1024) % 1024
GROUP BY ALL
