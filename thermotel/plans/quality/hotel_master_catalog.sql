WITH grouped AS (
    SELECT h.*, coalesce(g.group_id, h.id) AS master_id, coalesce(g.group_size, 1) AS id_count
    FROM asked_hotels h
    LEFT JOIN hotel_duplicate_groups g ON g.id = h.id
    WHERE origin = 'catalog' AND h.id IS NOT NULL
), survivors AS (
    SELECT *, count(*) OVER (PARTITION BY master_id) AS row_count,
           if(needs_lookup, found_lat, latitude::DOUBLE) AS lat, if(needs_lookup, found_lng, longitude::DOUBLE) AS lng
    FROM grouped
    QUALIFY row_number() OVER (
        PARTITION BY master_id
        ORDER BY coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) DESC,
                 len([field FOR field IN [name, country, city, address] IF field <> '']) DESC,
                 id, name, country, city, address, latitude, longitude
    ) = 1
)
SELECT master_id, name, country, city, address, s.lat AS latitude, s.lng AS longitude, p.geohash, id_count, row_count
FROM survivors s
LEFT JOIN point_cells p ON p.lat = s.lat AND p.lng = s.lng
