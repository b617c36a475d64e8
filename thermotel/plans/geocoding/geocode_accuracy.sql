SELECT rule, count(*) AS compared, count(*) FILTER (is_same) AS same_cell,
       quantile_cont(km, 0.5) AS median_km, quantile_cont(km, 0.9) AS p90_km
FROM (
    SELECT rule, a.geohash = b.geohash AS is_same,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
           ))) AS km
    FROM asked_hotels h
    JOIN point_cells a ON a.lat = h.latitude::DOUBLE AND a.lng = h.longitude::DOUBLE
    JOIN point_cells b ON b.lat = h.found_lat AND b.lng = h.found_lng
    WHERE origin = 'catalog'
)
GROUP BY ALL
