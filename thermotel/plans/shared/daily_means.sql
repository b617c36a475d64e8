SELECT geohash, cell_row, cell_column, reading_date, avg(avg_tmpr_c) AS mean_c FROM usable_readings GROUP BY ALL
