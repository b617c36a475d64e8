SELECT id, name, country, city, address, latitude, longitude, geohash FROM geocoded_hotels WHERE origin = 'catalog'
