WITH fates AS (
    SELECT country, geohash,
           CASE WHEN NOT needs_lookup THEN 'located'
                WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'repaired'
                ELSE 'failed' END AS fate
    FROM geocoded_hotels
    WHERE origin = 'catalog'
    UNION ALL
    SELECT country, NULL, 'dropped' FROM hotels WHERE id IS NULL AND (latitude IS NULL OR longitude IS NULL)
)
SELECT upper(country) AS country, count(*) AS total,
       count(*) FILTER (fate = 'located') AS located, count(*) FILTER (fate = 'repaired') AS repaired,
       count(*) FILTER (fate = 'failed') AS failed, count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (geohash IN (SELECT geohash FROM located_readings)) AS with_weather
FROM fates
GROUP BY 1
