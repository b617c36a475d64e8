SELECT geohash, reading_date, sum(s.readings)::BIGINT AS readings, count(*) AS sites, avg(site_c) AS balanced_c,
       min(mean_c) AS plain_c, max(s.readings) / sum(s.readings) AS top_site_share
FROM site_days s
JOIN daily_means USING (geohash, reading_date)
GROUP BY ALL
