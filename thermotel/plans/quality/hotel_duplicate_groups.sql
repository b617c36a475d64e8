WITH RECURSIVE named AS (
    SELECT DISTINCT id, lat, lng, replace(lower(name), ' ', '') AS text
    FROM placed_hotels
    WHERE id IS NOT NULL AND replace(name, ' ', '') <> ''
), nearby AS MATERIALIZED (
    SELECT one.id, two.id AS other_id, one.text AS a, two.text AS b
    FROM hotel_distances d
    JOIN named one ON one.lat = d.lat AND one.lng = d.lng
    JOIN named two ON two.lat = d.other_lat AND two.lng = d.other_lng
    WHERE d.distance_km <= 0.2 AND one.id <> two.id AND abs(length(one.text) - length(two.text)) <= 1
), links AS (
    SELECT DISTINCT id, other_id
    FROM nearby
    WHERE list_bool_or([
        left(a, i - 1) = left(b, i - 1)
        AND substr(a, i + (length(a) >= length(b))::INT) = substr(b, i + (length(b) >= length(a))::INT)
        FOR i IN range(1, greatest(length(a), length(b)) + 1)
    ])
), reached(id, other_id) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY id
