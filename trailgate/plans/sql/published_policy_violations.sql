SELECT p.row_id, p.fix_id,
       CASE WHEN f.fix_id IS NULL THEN 'gone'
            WHEN f.status IS NOT NULL THEN 'hidden'
            ELSE 'outside' END AS reason
FROM published_locations p LEFT JOIN fix_inside f ON f.fix_id = p.fix_id
WHERE f.fix_id IS NULL OR f.status IS NOT NULL OR f.inside = false
