WITH saved AS (SELECT * FROM gazetteer_positions QUALIFY count(*) OVER (PARTITION BY address_query) = 1)
SELECT *, 'saved' AS source FROM saved
UNION ALL
SELECT DISTINCT address_query, found_lat, found_lng, 'service'
FROM asked_hotels ANTI JOIN saved USING (address_query)
WHERE origin = 'catalog' AND needs_lookup AND found_lat BETWEEN -90 AND 90 AND found_lng BETWEEN -180 AND 180
