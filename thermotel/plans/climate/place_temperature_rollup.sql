SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END AS level,
       country, city, year, month, count(*) AS hotel_days, avg(mean_c) AS mean_c
FROM (
    SELECT upper(country) AS country, city, year(reading_date)::INT AS year, month(reading_date)::INT AS month, mean_c
    FROM hotels_prepared
    JOIN daily_means USING (geohash)
)
GROUP BY year, month, ROLLUP (country, city)
