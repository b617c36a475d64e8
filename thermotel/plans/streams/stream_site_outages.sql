SELECT lat, lng, sent_at AS last_seen, lead(sent_at) OVER (PARTITION BY lat, lng ORDER BY sent_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM weather_feed))) - epoch_us(sent_at)) / 3600e6
           AS silent_hours
FROM (SELECT DISTINCT lat, lng, sent_at FROM located_messages WHERE geohash IS NOT NULL)
QUALIFY silent_hours > 36
