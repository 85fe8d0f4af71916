WITH f AS (SELECT project_id, count(DISTINCT fix_id) AS fixes FROM locations GROUP BY project_id),
m AS (SELECT project_id, count(*) AS movements
      FROM (SELECT DISTINCT project_id, animal_id, start_date, end_date FROM movements) GROUP BY project_id)
SELECT coalesce(f.project_id, m.project_id) AS project_id, coalesce(fixes, 0) AS fixes,
       coalesce(movements, 0) AS movements
FROM f FULL OUTER JOIN m ON f.project_id = m.project_id
