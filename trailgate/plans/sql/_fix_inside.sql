-- Shared views for the reference queries: boundary edges and planar containment of fixes.
-- fix_inside: one row per distinct fix with inside (NULL, true or false) and restricted.
boundary_rows AS (
  SELECT project_id, shape, row_number() OVER () AS rid FROM boundaries
),
shape_parts AS (
  SELECT project_id, rid, unnest(shape) AS part, generate_subscripts(shape, 1) AS part_no
  FROM boundary_rows WHERE shape IS NOT NULL
),
part_rings AS (
  SELECT project_id, rid, part_no, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
  FROM shape_parts
),
ring_points AS (
  SELECT project_id, rid, part_no, ring_no, unnest(ring) AS pt, generate_subscripts(ring, 1) AS i
  FROM part_rings
),
edges AS (
  SELECT * FROM (
    SELECT project_id, rid, part_no, pt.lon AS x1, pt.lat AS y1,
           lead(pt.lon) OVER w AS x2, lead(pt.lat) OVER w AS y2
    FROM ring_points WINDOW w AS (PARTITION BY rid, part_no, ring_no ORDER BY i)
  ) WHERE x2 IS NOT NULL
),
restriction AS (
  SELECT project_id, bool_or(shape IS NOT NULL) AS restricted FROM boundaries GROUP BY project_id
),
fixes AS (
  SELECT DISTINCT ON (fix_id) fix_id, project_id, geom.lon AS x, geom.lat AS y, status
  FROM locations ORDER BY fix_id
),
fix_part AS (
  SELECT f.fix_id, e.rid, e.part_no,
         bool_or((e.x2 - e.x1) * (f.y - e.y1) - (e.y2 - e.y1) * (f.x - e.x1) = 0
                 AND f.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND f.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_border,
         sum(CASE WHEN (e.y1 > f.y) <> (e.y2 > f.y)
                   AND ((e.x2 - e.x1) * (f.y - e.y1) - (e.y2 - e.y1) * (f.x - e.x1)) * (e.y2 - e.y1) > 0
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM fixes f JOIN edges e ON e.project_id = f.project_id
  WHERE f.x IS NOT NULL AND f.y IS NOT NULL
  GROUP BY f.fix_id, e.rid, e.part_no
),
fix_interior AS (
  SELECT fix_id, bool_or(odd AND NOT on_border) AS interior FROM fix_part GROUP BY fix_id
),
fix_inside AS (
  SELECT f.fix_id, f.project_id, f.status, f.x AS lon, f.y AS lat,
         coalesce(r.restricted, false) AS restricted,
         CASE WHEN NOT coalesce(r.restricted, false) OR f.x IS NULL OR f.y IS NULL THEN NULL
              ELSE coalesce(i.interior, false) END AS inside
  FROM fixes f LEFT JOIN restriction r ON r.project_id = f.project_id
  LEFT JOIN fix_interior i ON i.fix_id = f.fix_id
)
