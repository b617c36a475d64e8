SELECT id, name, country, city, address, latitude, longitude, geohash, change_id,
       CASE WHEN NOT needs_lookup THEN 'given'
            WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'geocoded'
            ELSE 'failed' END AS source
FROM geocoded_hotels
WHERE origin = 'changes' AND change_id IN (SELECT change_id FROM latest_changes)
