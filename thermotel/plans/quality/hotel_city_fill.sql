WITH cityless AS (
    SELECT DISTINCT id, latitude, longitude, lat, lng
    FROM placed_hotels
    WHERE id IS NOT NULL AND coalesce(trim(city, ' '), '') = ''
), nearest AS (
    SELECT d.lat, d.lng, donor.city, donor.country, d.distance_km
    FROM hotel_distances d
    JOIN placed_hotels donor ON donor.lat = d.other_lat AND donor.lng = d.other_lng
    WHERE trim(donor.city, ' ') <> '' AND d.distance_km <= 10 AND (d.lat, d.lng) IN (SELECT (lat, lng) FROM cityless)
    QUALIFY row_number() OVER (
        PARTITION BY d.lat, d.lng
        ORDER BY round(d.distance_km * 1000), donor.city, donor.country NULLS LAST, d.distance_km
    ) = 1
)
SELECT id, latitude, longitude, city, country, distance_km FROM cityless LEFT JOIN nearest USING (lat, lng)
