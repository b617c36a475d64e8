SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(distance_km * 1000), lat, lng))::INT AS place,
       lat, lng, distance_km
FROM hotel_site_distances
WHERE distance_km <= 50
QUALIFY place <= 3
