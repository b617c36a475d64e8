SELECT DISTINCT address_query, outcome, if(outcome = 'ok', found_lat, NULL) AS lat,
       if(outcome = 'ok', found_lng, NULL) AS lng
FROM asked_hotels
WHERE origin = 'catalog' AND address_query IS NOT NULL
