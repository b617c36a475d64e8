-- Every hotel row with its query and the service's reply to it.
WITH addressed AS (
    SELECT h.*, coalesce(c.country_name, upper(h.country)) AS display_name,
           CASE WHEN city IS NULL THEN 'none'
                WHEN contains(address, city) AND (contains(address, ',') OR city = '') THEN 'as_is'
                WHEN contains(address, city) THEN 'commas_added'
                WHEN country IS NULL THEN 'none'
                ELSE 'city_level' END AS rule,
           CASE rule WHEN 'as_is' THEN address
                     WHEN 'commas_added' THEN replace(address, city, ', ' || city || ',')
                     WHEN 'city_level' THEN city || ', ' || display_name END AS address_query
    FROM listed_hotels h
    LEFT JOIN countries c ON c.country_code = upper(h.country)
)
SELECT a.*, r.latency_ms, id IS NOT NULL AND (latitude IS NULL OR longitude IS NULL) AS needs_lookup,
       CASE WHEN status = 200 AND latency_ms <= 5000 THEN results[1].geometry.lat END AS found_lat,
       CASE WHEN status = 200 AND latency_ms <= 5000 THEN results[1].geometry.lng END AS found_lng,
       CASE WHEN a.address_query IS NULL THEN NULL
            WHEN r.address_query IS NULL THEN 'no_answer'
            WHEN latency_ms > 5000 THEN 'timeout'
            WHEN status IS NULL OR status <> 200 THEN 'error'
            WHEN coalesce(len(results), 0) = 0 THEN 'empty'
            WHEN found_lat IS NULL OR found_lng IS NULL THEN 'no_geometry'
            ELSE 'ok' END AS outcome
FROM addressed a
LEFT JOIN geocoder_responses r ON r.address_query = a.address_query
