SELECT project_id, animal_id, fix_id, fix_date, geom.lon AS lon, geom.lat AS lat, status
FROM (SELECT DISTINCT * FROM locations)
WHERE fix_id IN (SELECT fix_id FROM location_ledger)
