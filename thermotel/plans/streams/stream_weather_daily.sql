SELECT geohash, reading_date, count(*) AS messages, avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM located_messages
WHERE geohash IS NOT NULL AND sent_at::DATE - reading_date <= 7
GROUP BY ALL
