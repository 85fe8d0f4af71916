SELECT p.row_id, p.fix_id, l.project_id, l.animal_id, l.fix_date, f.lon, f.lat
FROM published_locations p
JOIN (SELECT DISTINCT ON (fix_id) * FROM locations ORDER BY fix_id) l USING (fix_id)
JOIN fix_inside f USING (fix_id)
WHERE l.status IS NULL AND f.lon IS NOT NULL AND f.lat IS NOT NULL
  AND l.project_id IN (SELECT project_id FROM projects)
  AND (NOT f.restricted OR f.inside)
  AND (l.project_id, l.animal_id, l.fix_date, f.lon, f.lat) IS DISTINCT FROM (p.project_id, p.animal_id, p.fix_date, p.geom.lon, p.geom.lat)
