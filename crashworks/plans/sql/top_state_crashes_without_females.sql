SELECT row_number() OVER (ORDER BY count(DISTINCT crash_id) DESC, drvr_lic_state_id) AS rank,
       drvr_lic_state_id AS state, count(DISTINCT crash_id) AS n
FROM primary_person ANTI JOIN (FROM primary_person WHERE prsn_gndr_id = 'FEMALE') USING (crash_id)
WHERE crash_id IS NOT NULL AND upper(drvr_lic_state_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY drvr_lic_state_id
QUALIFY rank = 1
