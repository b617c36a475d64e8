SELECT h.id, s.lat, s.lng,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(s.lat - h.lat) / 2), 2)
           + cos(radians(h.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - h.lng) / 2), 2)
       ))) AS distance_km
FROM hotel_positions h
JOIN (SELECT DISTINCT lat, lng FROM located_readings WHERE geohash IS NOT NULL) s ON abs(s.lat - h.lat) < 0.5
