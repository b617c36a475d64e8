SELECT h.* EXCLUDE (geohash), w.* EXCLUDE (geohash), h.geohash
FROM hotels_prepared h
LEFT JOIN weather_daily w ON w.geohash = h.geohash
