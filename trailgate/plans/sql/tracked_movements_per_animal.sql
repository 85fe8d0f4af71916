SELECT animal_id, count(*) AS movements FROM movement_ledger GROUP BY animal_id
