-- The geohash of every valid point in any table, by halving the two ranges 30 times.
WITH RECURSIVE points(lat, lng) AS (
    SELECT lat, lng FROM weather
    UNION SELECT lat, lng FROM weather_feed
    UNION SELECT latitude::DOUBLE, longitude::DOUBLE FROM listed_hotels
    UNION SELECT results[1].geometry.lat, results[1].geometry.lng FROM geocoder_responses
), halving(lat, lng, step, south, west, bits, grid_row, grid_column) AS (
    SELECT lat, lng, 0, -90::DOUBLE, -180::DOUBLE, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM points
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    UNION ALL
    SELECT lat, lng, step + 1, south + upward * height, west + rightward * width,
           4 * bits + 2 * rightward + upward, 2 * grid_row + upward, 2 * grid_column + rightward
    FROM (
        SELECT *, 90 / pow(2, step) AS height, 180 / pow(2, step) AS width,
               (lat >= south + height)::INT AS upward, (lng >= west + width)::INT AS rightward
        FROM halving
        WHERE step < 30
    )
)
SELECT lat, lng,
       array_to_string(
           ['0123456789bcdefghjkmnpqrstuvwxyz'[1 + ((bits >> (55 - 5 * i)) & 31)] FOR i IN range(12)], ''
       ) AS full_hash,
       left(full_hash, 4) AS geohash, grid_row >> 20 AS cell_row, grid_column >> 20 AS cell_column
FROM halving
WHERE step = 30
