SELECT id, count(*) AS row_count, count(DISTINCT (name, country, city, address, latitude, longitude)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [city]) > 1, 'city', NULL),
           if(count(DISTINCT [address]) > 1, 'address', NULL),
           if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
           if(count(DISTINCT [longitude]) > 1, 'longitude', NULL)
       ) AS differing,
       count(DISTINCT geohash) AS cells
FROM hotels h
LEFT JOIN point_cells p ON p.lat = h.latitude::DOUBLE AND p.lng = h.longitude::DOUBLE
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
