SELECT id, reading_date, count(*) AS sites,
       sum(site_c / pow(greatest(distance_km, 1), 2)) / sum(1 / pow(greatest(distance_km, 1), 2)) AS weighted_c
FROM hotel_site_distances
JOIN site_days USING (lat, lng)
WHERE distance_km <= 20
GROUP BY ALL
