SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (
    SELECT id, date_trunc('week', reading_date)::DATE AS week_start, count(*)::INT AS days,
           sum(greatest(18 - mean_c, 0)) AS heating, sum(greatest(mean_c - 18, 0)) AS cooling
    FROM hotel_days
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY id ORDER BY week_start)
