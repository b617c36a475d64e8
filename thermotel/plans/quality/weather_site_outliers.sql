SELECT lat, lng, reading_date, geohash, site_c, median(site_c) OVER cell_day AS median_c,
       count(*) OVER cell_day AS sites
FROM site_days
WINDOW cell_day AS (PARTITION BY geohash, reading_date)
QUALIFY sites >= 3 AND round(abs(site_c - median_c), 6) > 8
