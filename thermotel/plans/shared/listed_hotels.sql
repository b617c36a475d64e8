-- The hotel rows of all three tables, told apart by their origin.
SELECT 'catalog' AS origin, NULL::BIGINT AS change_id, id, name, country, city, address, latitude, longitude FROM hotels
UNION ALL
SELECT 'lines', NULL, id, name, country, city, address, latitude, longitude FROM split_lines
UNION ALL
SELECT DISTINCT 'changes', change_id, id, name, country, city, address, latitude, longitude
FROM hotel_changes
WHERE NOT is_deleted
