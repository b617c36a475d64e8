SELECT change_id, id, p.geohash, count(message_id) AS messages, avg(avg_tmpr_c) AS mean_c, min(sent_at) AS first_sent_at
FROM (SELECT DISTINCT * FROM hotel_changes WHERE NOT is_deleted) c
JOIN point_cells p ON p.lat = c.latitude::DOUBLE AND p.lng = c.longitude::DOUBLE
LEFT JOIN (SELECT * FROM located_messages WHERE is_usable) m
    ON m.geohash = p.geohash AND sent_at >= changed_at AND sent_at < changed_at + INTERVAL 24 HOURS
GROUP BY ALL
