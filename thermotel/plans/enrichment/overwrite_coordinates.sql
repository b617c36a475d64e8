SELECT id, address_query, outcome, latitude AS given_latitude, longitude AS given_longitude,
       found_lat AS latitude, found_lng AS longitude
FROM asked_hotels
WHERE origin = 'catalog' AND needs_lookup
