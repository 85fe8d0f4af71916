SELECT 'published_locations' AS table_name, min(fix_date) AS first, max(fix_date) AS last FROM published_locations
UNION ALL
SELECT 'published_movements', min(start_date), max(start_date) FROM published_movements
