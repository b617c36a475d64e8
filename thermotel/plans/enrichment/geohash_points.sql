SELECT lat, lng, year, month, day, geohash, left(full_hash, 7) AS geohash_7, full_hash AS geohash_12
FROM located_readings
