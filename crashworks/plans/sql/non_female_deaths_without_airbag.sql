SELECT crash_id, unit_nbr, prsn_gndr_id AS gender, death_cnt AS deaths
FROM primary_person
WHERE death_cnt > 0 AND prsn_airbag_id = 'NOT DEPLOYED' AND prsn_gndr_id <> 'FEMALE'
