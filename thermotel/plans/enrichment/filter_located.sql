SELECT * FROM hotels WHERE latitude IS NOT NULL AND longitude IS NOT NULL
