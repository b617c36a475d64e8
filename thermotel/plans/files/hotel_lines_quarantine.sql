SELECT line_id, file_name, raw_line,
       CASE WHEN field_count <> 7 THEN 'field_count'
            WHEN id IS NULL THEN 'no_id'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS reason
FROM split_lines
WHERE reason IS NOT NULL
