WITH removed AS (
  SELECT c.fix_id FROM location_ledger c LEFT JOIN fix_inside f ON f.fix_id = c.fix_id
  WHERE f.fix_id IS NULL OR f.status IS NOT NULL OR (f.restricted AND f.inside = false)),
added AS (
  SELECT l.project_id, l.animal_id, l.fix_date, l.fix_id, f.lon, f.lat
  FROM (SELECT DISTINCT * FROM locations) l JOIN fix_inside f ON f.fix_id = l.fix_id
  WHERE f.status IS NULL AND f.project_id IN (SELECT project_id FROM projects)
    AND f.fix_id NOT IN (SELECT fix_id FROM location_ledger)
    AND (NOT f.restricted OR f.inside) AND f.lon IS NOT NULL AND f.lat IS NOT NULL
    AND l.fix_id NOT IN (SELECT fix_id FROM published_locations))
SELECT row_id, project_id, animal_id, fix_date, fix_id, geom, srid
FROM published_locations WHERE fix_id NOT IN (SELECT fix_id FROM removed)
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM published_locations) + row_number() OVER (ORDER BY fix_id),
       project_id, animal_id, fix_date, fix_id, {'lon': lon, 'lat': lat}, 4326
FROM added
