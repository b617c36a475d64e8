WITH marked AS (
    SELECT *, (lag(reading_date) OVER site = reading_date - 1 AND lag(min_c) OVER site = min_c) IS NOT TRUE
        AS starts_run
    FROM site_days
    WHERE min_c = max_c
    WINDOW site AS (PARTITION BY lat, lng ORDER BY reading_date)
)
SELECT lat, lng, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS days,
       min(min_c) AS stuck_c
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY lat, lng ORDER BY reading_date) AS run FROM marked)
GROUP BY lat, lng, run
HAVING count(*) >= 5
