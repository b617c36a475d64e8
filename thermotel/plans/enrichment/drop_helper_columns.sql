SELECT * EXCLUDE (geohash) FROM hotels_prepared
