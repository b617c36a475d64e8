SELECT id, country, city, address, rule, address_query FROM asked_hotels WHERE origin = 'catalog'
