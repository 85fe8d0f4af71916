-- uses: fix_inside, change_within
WITH edits AS (
  SELECT DISTINCT ON (c.fix_id, c.changed_at) c.fix_id, c.changed_at,
         CASE WHEN c.op = 'D' THEN 'deleted' WHEN c.status IS NOT NULL THEN 'hidden'
              WHEN r.restricted AND c.geom.lon IS NOT NULL AND c.geom.lat IS NOT NULL
                   AND c.change_id NOT IN (SELECT change_id FROM change_within) THEN 'outside' END AS reason
  FROM location_changes c LEFT JOIN restriction r USING (project_id)
  WHERE c.fix_id IN (SELECT fix_id FROM published_locations)
  ORDER BY c.fix_id, c.changed_at, c.change_id DESC
)
SELECT b.fix_id, b.changed_at,
       (SELECT min(e.changed_at) FROM edits e WHERE e.fix_id = b.fix_id AND e.changed_at > b.changed_at AND e.reason IS NULL),
       b.reason
FROM (SELECT *, lag(reason) OVER (PARTITION BY fix_id ORDER BY changed_at) AS before FROM edits) b
WHERE b.reason IS NOT NULL AND b.before IS NULL
