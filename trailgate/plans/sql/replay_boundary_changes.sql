WITH history AS (SELECT row_number() OVER () AS rid, * FROM boundary_history),
parts AS (SELECT rid, project_id, unnest(shape) AS part, generate_subscripts(shape, 1) AS part_no FROM history WHERE shape IS NOT NULL),
rings AS (SELECT rid, project_id, part_no, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no FROM parts),
points AS (SELECT rid, project_id, part_no, ring_no, unnest(ring) AS pt, generate_subscripts(ring, 1) AS i FROM rings),
sides AS (
  SELECT rid, project_id, part_no, pt.lon AS x1, pt.lat AS y1, lead(pt.lon) OVER w AS x2, lead(pt.lat) OVER w AS y2
  FROM points WINDOW w AS (PARTITION BY rid, part_no, ring_no ORDER BY i)
),
once AS (SELECT DISTINCT fix_id, project_id, fix_date, geom.lon AS x, geom.lat AS y FROM locations),
part_of AS (
  SELECT f.fix_id, e.rid, e.part_no,
         bool_or((e.x2 - e.x1) * (f.y - e.y1) - (e.y2 - e.y1) * (f.x - e.x1) = 0
                 AND f.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND f.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_border,
         sum(CASE WHEN (e.y1 > f.y) <> (e.y2 > f.y) AND ((e.x2 - e.x1) * (f.y - e.y1) - (e.y2 - e.y1) * (f.x - e.x1)) * (e.y2 - e.y1) > 0
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM once f JOIN sides e ON e.project_id = f.project_id AND e.x2 IS NOT NULL WHERE f.x IS NOT NULL AND f.y IS NOT NULL GROUP BY ALL
),
within AS (SELECT DISTINCT fix_id, rid FROM part_of WHERE odd AND NOT on_border),
moments AS (SELECT project_id, valid_from AS changed_at FROM history UNION SELECT project_id, valid_to FROM history WHERE valid_to IS NOT NULL),
tested AS (
  SELECT m.changed_at, f.fix_id, f.project_id,
         bool_or(w.rid IS NOT NULL) FILTER (h.valid_from < m.changed_at AND (h.valid_to IS NULL OR h.valid_to >= m.changed_at)) AS before,
         bool_or(w.rid IS NOT NULL) FILTER (h.valid_from <= m.changed_at AND (h.valid_to IS NULL OR h.valid_to > m.changed_at)) AS after
  FROM once f JOIN moments m ON m.project_id = f.project_id AND m.changed_at > f.fix_date
  LEFT JOIN history h ON h.project_id = f.project_id AND h.shape IS NOT NULL AND f.x IS NOT NULL AND f.y IS NOT NULL
  LEFT JOIN within w ON w.rid = h.rid AND w.fix_id = f.fix_id
  GROUP BY ALL
)
SELECT changed_at, fix_id, project_id, before, after FROM tested WHERE before IS DISTINCT FROM after
