SELECT * EXCLUDE (reading_date, is_usable) FROM located_messages WHERE geohash IS NOT NULL AND reading_date IS NOT NULL
