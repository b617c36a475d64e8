SELECT address_query, count(*) AS positions, min(lat) AS south, min(lng) AS west, max(lat) AS north, max(lng) AS east
FROM gazetteer_positions
GROUP BY ALL
HAVING count(*) > 1
