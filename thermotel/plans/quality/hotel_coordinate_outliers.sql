WITH members AS (
    SELECT *, quantile_disc(lat, 0.5) OVER town AS centre_lat, quantile_disc(lng, 0.5) OVER town AS centre_lng
    FROM placed_hotels
    WHERE country IS NOT NULL AND city <> ''
    WINDOW town AS (PARTITION BY upper(country), city)
    QUALIFY count(*) OVER town >= 5
)
SELECT id, country, city, latitude, longitude,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(lat - centre_lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(centre_lat)) * pow(sin(radians(lng - centre_lng) / 2), 2)
       ))) AS distance_km,
       abs(lng) <= 90 AND 2 * 6371 * asin(least(1, sqrt(greatest(0,
           pow(sin(radians(lng - centre_lat) / 2), 2)
           + cos(radians(lng)) * cos(radians(centre_lat)) * pow(sin(radians(lat - centre_lng) / 2), 2)
       )))) <= 50 AS looks_swapped
FROM members
WHERE distance_km > 50
