WITH removed AS (
  SELECT c.fix_id FROM location_ledger c LEFT JOIN fix_inside f ON f.fix_id = c.fix_id
  WHERE f.fix_id IS NULL OR f.status IS NOT NULL OR (f.restricted AND f.inside = false)),
added AS (
  SELECT f.fix_id FROM fix_inside f
  WHERE f.status IS NULL AND f.project_id IN (SELECT project_id FROM projects)
    AND f.fix_id NOT IN (SELECT fix_id FROM location_ledger)
    AND (NOT f.restricted OR f.inside) AND f.lon IS NOT NULL AND f.lat IS NOT NULL)
SELECT fix_id FROM location_ledger WHERE fix_id NOT IN (SELECT fix_id FROM removed)
UNION ALL SELECT fix_id FROM added
