SELECT * FROM hotels WHERE id IS NOT NULL AND (latitude IS NULL OR longitude IS NULL)
