-- The hotel rows that the enrichment keeps, with their final position and cell.
SELECT h.*, p.geohash
FROM (
    SELECT origin, change_id, needs_lookup, id, name, country, city, address,
           if(needs_lookup, found_lat, latitude::DOUBLE) AS latitude,
           if(needs_lookup, found_lng, longitude::DOUBLE) AS longitude
    FROM asked_hotels a
    WHERE id IS NOT NULL OR (a.latitude IS NOT NULL AND a.longitude IS NOT NULL)
) h
LEFT JOIN point_cells p ON p.lat = h.latitude AND p.lng = h.longitude
