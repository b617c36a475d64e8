SELECT id, name, country, city, address, latitude, longitude, w.* EXCLUDE (geohash)
FROM geocoded_hotels h
LEFT JOIN weather_daily w ON w.geohash = h.geohash
WHERE origin = 'lines'
