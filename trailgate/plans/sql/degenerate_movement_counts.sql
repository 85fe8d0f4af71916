SELECT project_id, count(*) AS degenerate
FROM (SELECT DISTINCT project_id, animal_id, start_date, end_date FROM movements WHERE distance <= 0)
GROUP BY project_id
