SELECT c.fix_id
FROM location_ledger c LEFT JOIN fix_inside f ON f.fix_id = c.fix_id
WHERE f.fix_id IS NULL OR f.status IS NOT NULL OR (f.restricted AND f.inside = false)
