SELECT 'location_ledger' AS table_name, count(*) AS key_count FROM location_ledger
UNION ALL
SELECT 'movement_ledger', count(*) FROM movement_ledger
