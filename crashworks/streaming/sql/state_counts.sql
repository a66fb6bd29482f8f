SELECT drvr_lic_state_id AS state, count(*) AS n, row_number() OVER (ORDER BY n DESC, state NULLS LAST) AS rank
FROM primary_person
WHERE prsn_gndr_id <> 'FEMALE'
GROUP BY drvr_lic_state_id
