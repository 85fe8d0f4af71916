SELECT project_id, animal_id, count(DISTINCT fix_id) AS fixes
FROM locations
WHERE fix_id IN (SELECT fix_id FROM location_ledger)
  AND status IS NULL
  AND project_id IN (SELECT project_id FROM projects)
GROUP BY project_id, animal_id
