SELECT project_id, count(DISTINCT fix_id) AS hidden FROM locations WHERE status IS NOT NULL GROUP BY project_id
