SELECT geohash, count(*) AS days, max(reading_date) AS last_date, avg(d.mean_c) AS mean_c,
       regr_slope(d.mean_c, from_last) AS slope_c_per_day, regr_intercept(d.mean_c, from_last) AS fitted_last_c
FROM (SELECT *, reading_date - max(reading_date) OVER (PARTITION BY geohash) AS from_last FROM daily_means) d
GROUP BY geohash
HAVING count(*) >= 10
