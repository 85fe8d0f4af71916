SELECT project_id, status, count(*) AS outside FROM fix_inside WHERE inside = false GROUP BY project_id, status
