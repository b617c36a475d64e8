SELECT *, (mean_c - baseline_c) / spread_c AS score
FROM (
    SELECT a.geohash, a.reading_date, a.mean_c, avg(b.mean_c) AS baseline_c, stddev_samp(b.mean_c) AS spread_c
    FROM daily_means a
    JOIN daily_means b ON b.geohash = a.geohash AND b.reading_date BETWEEN a.reading_date - 28 AND a.reading_date - 1
    GROUP BY ALL
    HAVING count(*) >= 14
)
WHERE round(spread_c, 6) >= 0.1 AND round(abs(score), 6) >= 3
