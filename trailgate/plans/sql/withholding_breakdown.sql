SELECT f.project_id,
       CASE WHEN f.fix_id IN (SELECT fix_id FROM location_ledger) THEN 'tracked'
            WHEN f.project_id NOT IN (SELECT project_id FROM projects) THEN 'not_opted_in'
            WHEN f.status IS NOT NULL THEN 'hidden'
            WHEN f.inside = false THEN 'outside'
            WHEN f.restricted AND f.inside IS NULL THEN 'unknown_position'
            ELSE 'to_add' END AS reason,
       count(*) AS fixes
FROM fix_inside f
GROUP BY 1, 2
