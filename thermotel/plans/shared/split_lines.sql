-- The lines that aren't blank, split into fields and typed.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM hotel_lines
    WHERE trim(raw_line, ' ') <> ''
)
SELECT line_id, file_name, raw_line, len(fields) AS field_count,
       CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN TRY_CAST(fields[1] AS BIGINT) END AS id,
       fields[2] AS name, fields[3] AS country, fields[4] AS city, fields[5] AS address,
       CASE WHEN regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)')
           THEN TRY_CAST(fields[6] AS FLOAT) END AS latitude,
       CASE WHEN regexp_full_match(fields[7], '[+-]?(\d+\.?\d*|\.\d+)')
           THEN TRY_CAST(fields[7] AS FLOAT) END AS longitude
FROM split
