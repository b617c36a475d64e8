SELECT a.id, a.reading_date, a.mean_c, count(*)::INT AS days_in_window, avg(b.mean_c) AS week_c,
       a.mean_c - max(b.mean_c) FILTER (b.reading_date = a.reading_date - 1) AS change_c
FROM hotel_days a
JOIN hotel_days b ON b.id = a.id AND b.reading_date BETWEEN a.reading_date - 6 AND a.reading_date
GROUP BY a.id, a.reading_date, a.mean_c
