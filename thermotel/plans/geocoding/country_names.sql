SELECT id, country, display_name AS country_name FROM asked_hotels WHERE origin = 'catalog'
