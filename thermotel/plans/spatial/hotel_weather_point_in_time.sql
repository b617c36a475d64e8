WITH versions AS (
    SELECT id, NULL::BIGINT AS change_id, TIMESTAMP '-infinity' AS changed_at, geohash FROM hotel_positions
    UNION ALL
    SELECT id, change_id, changed_at, if(is_deleted, NULL, p.geohash)
    FROM hotel_changes c
    LEFT JOIN point_cells p ON p.lat = c.latitude::DOUBLE AND p.lng = c.longitude::DOUBLE
), in_force AS (
    SELECT id, reading_date, geohash, change_id
    FROM versions
    JOIN (SELECT DISTINCT reading_date FROM daily_means) ON changed_at::DATE <= reading_date
    QUALIFY row_number() OVER (PARTITION BY id, reading_date ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, reading_date, geohash, change_id, mean_c FROM in_force JOIN daily_means USING (geohash, reading_date)
