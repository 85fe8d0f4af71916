SELECT c.project_id, c.animal_id, c.start_date, c.end_date
FROM movement_ledger c
WHERE NOT EXISTS (SELECT 1 FROM movements m
                  WHERE m.project_id = c.project_id AND m.animal_id = c.animal_id
                    AND m.start_date = c.start_date AND m.end_date = c.end_date)
