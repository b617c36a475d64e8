SELECT * FROM located_readings WHERE geohash IS NOT NULL AND reading_date IS NOT NULL AND avg_tmpr_c BETWEEN -90 AND 60
