WITH winners AS (
    SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, year, month, day, message_id
    FROM located_messages
    WHERE geohash IS NOT NULL AND reading_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lng, reading_date ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT *, NULL::BIGINT AS message_id FROM weather ANTI JOIN winners USING (lat, lng, year, month, day)
UNION ALL
SELECT * FROM winners
