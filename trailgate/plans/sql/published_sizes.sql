SELECT 'published_locations' AS table_name, count(*) AS row_count FROM published_locations
UNION ALL
SELECT 'published_movements', count(*) FROM published_movements
