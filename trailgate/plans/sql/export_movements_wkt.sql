SELECT DISTINCT project_id, animal_id, start_date, end_date,
       'LINESTRING (' || geom[1].lon || ' ' || geom[1].lat || ', ' || geom[2].lon || ' ' || geom[2].lat || ')' AS wkt
FROM movements
