SELECT * FROM hotel_weather WHERE try(make_date(year, month, day)) BETWEEN DATE '2024-01-15' AND DATE '2024-02-14'
