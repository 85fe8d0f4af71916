SELECT row_id,
       CAST(CAST(round(CAST(printf('%.5e', CAST(duration AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS duration_label,
       CAST(CAST(round(CAST(printf('%.5e', CAST(distance AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS distance_label,
       CAST(CAST(round(CAST(printf('%.5e', CAST(speed AS DOUBLE)) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) AS speed_label
FROM published_movements
