SELECT row_number() OVER (ORDER BY count(*) DESC, drvr_lic_state_id NULLS LAST) AS rank,
       drvr_lic_state_id AS state, count(*) AS n
FROM primary_person
WHERE prsn_gndr_id <> 'FEMALE'
GROUP BY drvr_lic_state_id
QUALIFY rank = 1
