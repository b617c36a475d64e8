SELECT * FROM hotel_weather
