WITH fixes AS (SELECT fix_id, bool_or(status IS NOT NULL) AS hidden FROM locations GROUP BY fix_id),
built AS (SELECT DISTINCT * FROM movement_fixes)
SELECT p.row_id, r.start_reason, r.end_reason FROM published_movements p JOIN (
  SELECT b.project_id, b.animal_id, b.start_date, b.end_date,
         CASE WHEN b.start_fix_id IS NULL THEN NULL WHEN s.fix_id IS NULL THEN 'gone' WHEN s.hidden THEN 'hidden' END AS start_reason,
         CASE WHEN b.end_fix_id IS NULL THEN NULL WHEN e.fix_id IS NULL THEN 'gone' WHEN e.hidden THEN 'hidden' END AS end_reason
  FROM built b LEFT JOIN fixes s ON s.fix_id = b.start_fix_id LEFT JOIN fixes e ON e.fix_id = b.end_fix_id
) r USING (project_id, animal_id, start_date, end_date)
WHERE r.start_reason IS NOT NULL OR r.end_reason IS NOT NULL
