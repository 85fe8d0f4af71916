WITH fixes AS (SELECT DISTINCT fix_id FROM published_locations),
moves AS (SELECT DISTINCT project_id, animal_id, start_date, end_date FROM published_movements WHERE length(project_id) <= 16 AND length(animal_id) <= 16),
sizes AS (
  SELECT 'published_locations' AS t, (SELECT count(*) FROM published_locations) AS before, 0 AS added, (SELECT count(*) FROM fixes) AS after
  UNION ALL
  SELECT 'published_movements', (SELECT count(*) FROM published_movements), 0, (SELECT count(*) FROM moves)
  UNION ALL
  SELECT 'location_ledger', (SELECT count(*) FROM location_ledger),
         (SELECT count(*) FROM (SELECT * FROM fixes EXCEPT SELECT fix_id FROM location_ledger)), (SELECT count(*) FROM fixes)
  UNION ALL
  SELECT 'movement_ledger', (SELECT count(*) FROM movement_ledger),
         (SELECT count(*) FROM (SELECT * FROM moves EXCEPT SELECT project_id, animal_id, start_date, end_date FROM movement_ledger)), (SELECT count(*) FROM moves)
)
SELECT t, before, added, before + added - after, after FROM sizes
