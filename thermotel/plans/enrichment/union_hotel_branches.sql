SELECT *, 'located' AS branch FROM hotels_located
UNION ALL
SELECT *, 'repaired' FROM hotels_repaired
