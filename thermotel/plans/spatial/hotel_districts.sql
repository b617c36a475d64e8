WITH RECURSIVE neighbours AS (
    SELECT one.id, two.id AS other_id
    FROM hotel_distances d
    JOIN hotel_positions one ON one.lat = d.lat AND one.lng = d.lng
    JOIN hotel_positions two ON two.lat = d.other_lat AND two.lng = d.other_lng
    WHERE d.distance_km <= 0.3 AND one.id <> two.id
), cores AS (
    SELECT id FROM neighbours GROUP BY id HAVING count(*) >= 4
), to_cores AS (
    SELECT * FROM neighbours WHERE other_id IN (SELECT id FROM cores)
), reached(id, other_id) AS (
    SELECT id, id FROM cores
    UNION
    SELECT reached.id, to_cores.other_id FROM reached JOIN to_cores ON to_cores.id = reached.other_id
), districts AS (
    SELECT id, min(other_id) AS district_id FROM reached GROUP BY id
), borders AS (
    SELECT to_cores.id, min(district_id) AS district_id
    FROM to_cores
    JOIN districts ON districts.id = to_cores.other_id
    GROUP BY ALL
)
SELECT id,
       CASE WHEN d.district_id IS NOT NULL THEN 'core'
            WHEN b.district_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS role,
       coalesce(d.district_id, b.district_id) AS district_id
FROM hotel_positions
LEFT JOIN districts d USING (id)
LEFT JOIN borders b USING (id)
