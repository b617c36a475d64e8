SELECT id, address_query,
       CASE WHEN positions = 1 THEN 'hit' WHEN positions > 1 THEN 'ambiguous' ELSE 'miss' END AS outcome,
       if(positions = 1, lat, NULL) AS latitude, if(positions = 1, lng, NULL) AS longitude
FROM asked_hotels
LEFT JOIN (
    SELECT address_query, count(*) AS positions, min(lat) AS lat, min(lng) AS lng FROM gazetteer_positions GROUP BY ALL
) USING (address_query)
WHERE origin = 'catalog' AND needs_lookup
