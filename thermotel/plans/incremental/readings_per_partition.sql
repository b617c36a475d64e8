-- What the weather store must hold after all loads, however its files are cut.
SELECT year, month, day, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (
    SELECT *, count(*) AS copies
    FROM (
        SELECT * FROM weather
        UNION ALL
        SELECT * EXCLUDE (message_id, sent_at) FROM (SELECT DISTINCT * FROM weather_feed)
    )
    GROUP BY ALL
)
GROUP BY ALL
