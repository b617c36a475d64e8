SELECT id, name, country, city, address, latitude, longitude FROM split_lines
