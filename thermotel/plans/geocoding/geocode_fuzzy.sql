-- DuckDB's levenshtein counts bytes, so one edit is stated as: equal once a character is left out of the longer
-- text, or out of both at the same place.
WITH wanted AS (
    SELECT DISTINCT address_query, trim(regexp_replace(lower(address_query), ' +', ' ', 'g'), ' ') AS a
    FROM asked_hotels
    WHERE origin = 'catalog' AND needs_lookup AND address_query IS NOT NULL
), entries AS (
    SELECT address_query AS matched_text, lat, lng, trim(regexp_replace(lower(address_query), ' +', ' ', 'g'), ' ') AS b
    FROM gazetteer_positions
), matches AS (
    SELECT address_query, matched_text, (a <> b)::INT AS edits, lat, lng
    FROM wanted
    JOIN entries ON abs(length(a) - length(b)) <= 1
        AND (left(a, 1) = left(b, 1) OR right(a, 1) = right(b, 1) OR length(a || b) <= 2)
    WHERE a = b OR list_bool_or([
        left(a, i - 1) = left(b, i - 1)
        AND substr(a, i + (length(a) >= length(b))::INT) = substr(b, i + (length(b) >= length(a))::INT)
        FOR i IN range(1, greatest(length(a), length(b)) + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY address_query ORDER BY edits, matched_text, lat, lng) = 1
)
SELECT address_query, matched_text, edits, lat, lng FROM wanted LEFT JOIN matches USING (address_query)
