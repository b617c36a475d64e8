SELECT h.* EXCLUDE (geohash), w.* EXCLUDE (geohash, readings)
FROM hotels_prepared h
LEFT JOIN weather_daily_merge w ON w.geohash = h.geohash
