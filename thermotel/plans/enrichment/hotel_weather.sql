SELECT * EXCLUDE (geohash) FROM join_on_geohash
