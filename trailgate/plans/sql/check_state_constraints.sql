WITH counted AS (
  SELECT 'location_ledger' AS t, fix_id IS NULL AS missing, false AS long,
         fix_id IS NOT NULL AND count(*) OVER (PARTITION BY fix_id) > 1 AS again FROM location_ledger
  UNION ALL
  SELECT 'movement_ledger', project_id IS NULL OR animal_id IS NULL OR start_date IS NULL OR end_date IS NULL,
         coalesce(length(project_id) > 16, false) OR coalesce(length(animal_id) > 16, false),
         project_id IS NOT NULL AND animal_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
         AND count(*) OVER (PARTITION BY project_id, animal_id, start_date, end_date) > 1 FROM movement_ledger
  UNION ALL
  SELECT 'published_locations', row_id IS NULL OR project_id IS NULL OR animal_id IS NULL OR fix_date IS NULL OR fix_id IS NULL,
         false, row_id IS NOT NULL AND count(*) OVER (PARTITION BY row_id) > 1 FROM published_locations
  UNION ALL
  SELECT 'published_movements', row_id IS NULL OR project_id IS NULL OR animal_id IS NULL OR start_date IS NULL
         OR end_date IS NULL OR duration IS NULL OR distance IS NULL OR speed IS NULL,
         false, row_id IS NOT NULL AND count(*) OVER (PARTITION BY row_id) > 1 FROM published_movements
),
totals AS (SELECT t, count_if(missing) AS missing, count_if(again) AS again, count_if(long) AS long FROM counted GROUP BY t)
SELECT t, 'null_value', missing FROM totals UNION ALL
SELECT t, 'repeated_key', again FROM totals UNION ALL
SELECT t, 'id_too_long', long FROM totals WHERE t = 'movement_ledger'
