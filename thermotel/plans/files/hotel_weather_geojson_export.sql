WITH features AS (
    SELECT id, name, country, city, address, latitude AS lat, longitude AS lng,
           list(DISTINCT struct_pack(
               reading_date, f := if(isfinite(avgTempF), avgTempF, NULL), c := if(isfinite(avgTempC), avgTempC, NULL)
           )) FILTER (reading_date IS NOT NULL) AS entries
    FROM (
        SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS reading_date
        FROM hotel_weather
    )
    GROUP BY id, name, country, city, address, latitude, longitude
), listed AS (
    SELECT * EXCLUDE (entries), lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AS has_geometry,
           unnest(coalesce(list_sort(entries), [NULL])) AS entry,
           unnest(coalesce(generate_series(1, len(entries)), [NULL]))::INT AS position
    FROM features
)
SELECT id::VARCHAR AS id, name, country, city, address,
       if(has_geometry, lat, NULL) AS latitude, if(has_geometry, lng, NULL) AS longitude,
       position, entry.reading_date AS reading_date, entry.f AS avgTempF, entry.c AS avgTempC
FROM listed
