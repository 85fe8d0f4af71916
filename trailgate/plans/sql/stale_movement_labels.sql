WITH l AS (
  SELECT row_id, duration_t, distance_t, speed_t,
         CAST(CAST(round(CAST(printf('%.5e', CAST(duration AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS d,
         CAST(CAST(round(CAST(printf('%.5e', CAST(distance AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS s,
         CAST(CAST(round(CAST(printf('%.5e', CAST(speed AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS v
  FROM published_movements)
SELECT row_id, 'duration_t' AS column_name, duration_t AS label, d AS expected FROM l WHERE duration_t IS NOT NULL AND duration_t IS DISTINCT FROM d
UNION ALL SELECT row_id, 'distance_t', distance_t, s FROM l WHERE distance_t IS NOT NULL AND distance_t IS DISTINCT FROM s
UNION ALL SELECT row_id, 'speed_t', speed_t, v FROM l WHERE speed_t IS NOT NULL AND speed_t IS DISTINCT FROM v
