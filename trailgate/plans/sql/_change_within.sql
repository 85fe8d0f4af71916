-- change_within: ids of the edits that place their fix in the interior of their project's boundary.
changed_part AS (
  SELECT c.change_id, e.rid, e.part_no,
         bool_or((e.x2 - e.x1) * (c.geom.lat - e.y1) - (e.y2 - e.y1) * (c.geom.lon - e.x1) = 0
                 AND c.geom.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.geom.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_border,
         sum(CASE WHEN (e.y1 > c.geom.lat) <> (e.y2 > c.geom.lat)
                   AND ((e.x2 - e.x1) * (c.geom.lat - e.y1) - (e.y2 - e.y1) * (c.geom.lon - e.x1)) * (e.y2 - e.y1) > 0
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM (SELECT DISTINCT change_id, project_id, geom FROM location_changes) c JOIN edges e USING (project_id)
  GROUP BY ALL
),
change_within AS (SELECT DISTINCT change_id FROM changed_part WHERE odd AND NOT on_border)
