-- The catalog rows whose own coordinates are valid.
SELECT h.*, p.*
FROM hotels h
JOIN point_cells p ON p.lat = h.latitude::DOUBLE AND p.lng = h.longitude::DOUBLE
