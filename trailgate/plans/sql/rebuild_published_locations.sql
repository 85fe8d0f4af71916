SELECT row_number() OVER (ORDER BY l.fix_id) AS row_id, l.project_id, l.animal_id, l.fix_date, l.fix_id,
       {'lon': f.lon, 'lat': f.lat} AS geom, 4326 AS srid
FROM (SELECT DISTINCT * FROM locations) l JOIN fix_inside f ON f.fix_id = l.fix_id
WHERE f.status IS NULL AND f.project_id IN (SELECT project_id FROM projects)
  AND (NOT f.restricted OR f.inside) AND f.lon IS NOT NULL AND f.lat IS NOT NULL
