SELECT h.*, p.geohash
FROM filter_located h
LEFT JOIN point_cells p ON p.lat = h.latitude::DOUBLE AND p.lng = h.longitude::DOUBLE
