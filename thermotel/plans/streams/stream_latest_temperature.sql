SELECT geohash, reading_date, sent_at, message_id, avg_tmpr_c
FROM located_messages
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY reading_date DESC, sent_at DESC, message_id DESC) = 1
