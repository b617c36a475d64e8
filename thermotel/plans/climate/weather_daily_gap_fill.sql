SELECT geohash, reading_date, mean_c, false AS filled FROM daily_means
UNION ALL
SELECT geohash, reading_date + step::INT, mean_c + (next_c - mean_c) * step / span, true
FROM (
    SELECT *, lead(reading_date) OVER cell - reading_date AS span, lead(mean_c) OVER cell AS next_c
    FROM daily_means
    WINDOW cell AS (PARTITION BY geohash ORDER BY reading_date)
)
JOIN range(1, 8) steps(step) ON step < span
WHERE span <= 8
