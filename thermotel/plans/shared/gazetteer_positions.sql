SELECT DISTINCT * FROM gazetteer
WHERE address_query IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
