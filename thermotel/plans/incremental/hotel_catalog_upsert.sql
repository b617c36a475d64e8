SELECT *, NULL::BIGINT AS change_id FROM hotels ANTI JOIN latest_changes USING (id)
UNION ALL
SELECT id, name, country, city, address, latitude, longitude, change_id FROM latest_changes WHERE NOT is_deleted
