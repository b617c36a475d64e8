WITH events AS (
    (SELECT NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, *
     FROM hotels
     WHERE id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, country, city, address, latitude, longitude) = 1)
    UNION ALL BY NAME
    (SELECT * FROM hotel_changes QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)
), stated AS (
    SELECT *, CASE WHEN NOT is_deleted THEN struct_pack(name, country, city, address, latitude, longitude) END AS state
    FROM events
), effective AS (
    SELECT * FROM stated QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id, (count(state) OVER in_time)::INT AS version, name, country, city, address, latitude, longitude,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, change_id
FROM effective
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
