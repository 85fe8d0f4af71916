-- uses: fix_inside, change_within
SELECT DISTINCT l.fix_id FROM location_ledger l JOIN location_changes c USING (fix_id) LEFT JOIN restriction r USING (project_id)
WHERE c.op = 'D' OR c.status IS NOT NULL
   OR (r.restricted AND c.geom.lon IS NOT NULL AND c.geom.lat IS NOT NULL AND c.change_id NOT IN (SELECT change_id FROM change_within))
