SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, year, month, day,
       CASE WHEN geohash IS NULL THEN 'position'
            WHEN reading_date IS NULL THEN 'date'
            WHEN avg_tmpr_f IS NULL AND avg_tmpr_c IS NULL THEN 'no_temperature'
            WHEN avg_tmpr_c NOT BETWEEN -90 AND 60 OR avg_tmpr_f NOT BETWEEN -130 AND 140 THEN 'implausible'
            WHEN round(abs(avg_tmpr_f - (1.8 * avg_tmpr_c + 32)), 6) > 1 THEN 'unit_mismatch' END AS reason
FROM located_readings
WHERE reason IS NOT NULL
