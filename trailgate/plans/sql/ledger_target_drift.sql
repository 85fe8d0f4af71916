WITH lc AS (SELECT fix_id, count(*) AS copies FROM published_locations GROUP BY fix_id),
lk AS (SELECT coalesce(c.fix_id, l.fix_id) AS fix_id, coalesce(c.copies, 0) AS copies,
              l.fix_id IS NOT NULL AS in_ledger
       FROM lc c FULL OUTER JOIN location_ledger l ON l.fix_id = c.fix_id),
mc AS (SELECT project_id, animal_id, start_date, end_date, count(*) AS copies
       FROM published_movements GROUP BY ALL),
mk AS (SELECT coalesce(c.project_id, l.project_id) AS project_id,
              coalesce(c.animal_id, l.animal_id) AS animal_id,
              coalesce(c.start_date, l.start_date) AS start_date,
              coalesce(c.end_date, l.end_date) AS end_date,
              coalesce(c.copies, 0) AS copies, l.project_id IS NOT NULL AS in_ledger
       FROM mc c FULL OUTER JOIN movement_ledger l
         ON l.project_id = c.project_id AND l.animal_id = c.animal_id
        AND l.start_date = c.start_date AND l.end_date = c.end_date)
SELECT 'published_locations' AS table_name, fix_id, NULL::VARCHAR AS project_id, NULL::VARCHAR AS animal_id,
       NULL::TIMESTAMP AS start_date, NULL::TIMESTAMP AS end_date, 'untracked_row' AS problem, copies
FROM lk WHERE copies > 0 AND NOT in_ledger
UNION ALL SELECT 'published_locations', fix_id, NULL, NULL, NULL, NULL, 'missing_row', copies FROM lk WHERE copies = 0 AND in_ledger
UNION ALL SELECT 'published_locations', fix_id, NULL, NULL, NULL, NULL, 'repeated_row', copies FROM lk WHERE copies > 1
UNION ALL SELECT 'published_movements', NULL, project_id, animal_id, start_date, end_date, 'untracked_row', copies FROM mk WHERE copies > 0 AND NOT in_ledger
UNION ALL SELECT 'published_movements', NULL, project_id, animal_id, start_date, end_date, 'missing_row', copies FROM mk WHERE copies = 0 AND in_ledger
UNION ALL SELECT 'published_movements', NULL, project_id, animal_id, start_date, end_date, 'repeated_row', copies FROM mk WHERE copies > 1
