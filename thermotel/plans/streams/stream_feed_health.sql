SELECT date_trunc('hour', sent_at) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (NOT is_usable) AS unusable, count(*) FILTER (sent_at::DATE - reading_date > 2) AS back_dated
FROM located_messages
JOIN (SELECT message_id, count(*) AS copies FROM weather_feed GROUP BY ALL) USING (message_id)
GROUP BY ALL
