WITH ranges AS (
    SELECT geohash, year(reading_date)::INT AS year, month(reading_date)::INT AS month,
           max(mean_c) - min(mean_c) AS range_c
    FROM daily_means
    GROUP BY ALL
), widest AS (
    SELECT upper(country) AS country, year, month, id, max(range_c) AS range_c
    FROM placed_hotels
    JOIN ranges USING (geohash)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT country, year, month,
       (row_number() OVER (PARTITION BY country, year, month ORDER BY round(range_c, 6) DESC, id))::INT AS place, id,
       range_c
FROM widest
QUALIFY place <= 10
