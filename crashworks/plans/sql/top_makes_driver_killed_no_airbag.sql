SELECT row_number() OVER (ORDER BY count(*) DESC, veh_make_id) AS rank, veh_make_id AS make, count(*) AS n
FROM units
SEMI JOIN (FROM primary_person WHERE death_cnt > 0 AND prsn_airbag_id = 'NOT DEPLOYED') USING (crash_id, unit_nbr)
WHERE upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY veh_make_id
QUALIFY rank <= 5
