SELECT id, name, country, city, address, latitude, longitude, w.* EXCLUDE (geohash)
FROM geocoded_hotels h
LEFT JOIN weather_daily w ON w.geohash = h.geohash
WHERE (origin = 'catalog' AND NOT EXISTS (SELECT 1 FROM latest_changes c WHERE c.id = h.id))
   OR (origin = 'changes' AND change_id IN (SELECT change_id FROM latest_changes))
