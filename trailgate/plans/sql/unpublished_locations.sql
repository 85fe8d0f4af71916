SELECT DISTINCT project_id, animal_id, fix_id, fix_date, geom.lon AS lon, geom.lat AS lat, status
FROM locations
WHERE status IS NULL
  AND project_id IN (SELECT project_id FROM projects)
  AND fix_id NOT IN (SELECT fix_id FROM location_ledger)
