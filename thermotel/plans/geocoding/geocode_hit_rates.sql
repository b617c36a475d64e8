SELECT rule, coalesce(outcome, 'no_query') AS outcome, sum(hotel_rows)::BIGINT AS hotel_rows,
       count(address_query) AS queries, avg(latency_ms) AS mean_latency_ms
FROM (
    SELECT rule, outcome, address_query, latency_ms, count(*) AS hotel_rows
    FROM asked_hotels
    WHERE origin = 'catalog' AND needs_lookup
    GROUP BY ALL
)
GROUP BY ALL
