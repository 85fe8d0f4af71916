SELECT l.project_id, l.animal_id, l.fix_id, l.fix_date, f.lat, f.lon
FROM (SELECT DISTINCT ON (fix_id) * FROM locations ORDER BY fix_id) l
JOIN fix_inside f ON f.fix_id = l.fix_id
WHERE l.status IS NULL
  AND l.project_id IN (SELECT project_id FROM projects)
  AND l.fix_id NOT IN (SELECT fix_id FROM location_ledger)
  AND (NOT f.restricted OR f.inside)
