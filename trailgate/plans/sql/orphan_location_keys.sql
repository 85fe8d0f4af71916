SELECT fix_id FROM location_ledger WHERE fix_id NOT IN (SELECT fix_id FROM locations)
