-- Pairs of hotel positions, a position with itself included, that may be within 10 km.
WITH spots AS (SELECT DISTINCT lat, lng FROM placed_hotels)
SELECT a.lat, a.lng, b.lat AS other_lat, b.lng AS other_lng,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
       ))) AS distance_km
FROM spots a
JOIN spots b ON abs(a.lat - b.lat) < 0.1
