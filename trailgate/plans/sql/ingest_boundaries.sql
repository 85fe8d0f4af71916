WITH checked AS (
  SELECT project_id, shape,
         coalesce(list_bool_or(list_transform(flatten(coalesce(shape, [])), lambda r:
             len(r) < 4 OR r[1] IS DISTINCT FROM r[len(r)]
             OR NOT list_bool_and(list_transform(r, lambda p:
                 p IS NOT NULL AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90)))), false) AS bad
  FROM boundaries)
SELECT project_id, count(*) AS rows_in,
       sum(coalesce(len(shape), 0)) AS parts,
       sum(coalesce(len(flatten(shape)), 0)) AS rings,
       sum(coalesce(len(flatten(flatten(shape))), 0)) AS vertices,
       bool_and(shape IS NULL) AS null_shape
FROM checked WHERE NOT bad AND project_id IS NOT NULL GROUP BY project_id
