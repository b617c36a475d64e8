SELECT h.id, d.reading_date, d.mean_c FROM hotel_positions h JOIN daily_means d USING (geohash)
