SELECT * FROM placed_hotels WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY lat, lng) = 1
