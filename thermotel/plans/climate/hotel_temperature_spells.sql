WITH extreme AS (
    SELECT *, CASE WHEN round(mean_c, 6) < 0 THEN 'frost' WHEN round(mean_c, 6) > 30 THEN 'heat' END AS kind
    FROM hotel_days
    WHERE kind IS NOT NULL
), marked AS (
    SELECT *, (lag(reading_date) OVER hotel = reading_date - 1 AND lag(kind) OVER hotel = kind) IS NOT TRUE
        AS starts_spell
    FROM extreme
    WINDOW hotel AS (PARTITION BY id ORDER BY reading_date)
)
SELECT id, min(reading_date) AS first_date, max(reading_date) AS last_date, kind, count(*)::INT AS days,
       if(kind = 'frost', min(mean_c), max(mean_c)) AS peak_c
FROM (SELECT *, sum(starts_spell::INT) OVER (PARTITION BY id ORDER BY reading_date) AS spell FROM marked)
GROUP BY id, kind, spell
HAVING count(*) >= 3
