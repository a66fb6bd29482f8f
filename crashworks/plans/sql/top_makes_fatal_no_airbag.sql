SELECT row_number() OVER (ORDER BY count(*) DESC, veh_make_id) AS rank, veh_make_id AS make, count(*) AS n
FROM units u JOIN primary_person p USING (crash_id)
WHERE p.death_cnt > 0 AND prsn_airbag_id = 'NOT DEPLOYED' AND veh_make_id IS NOT NULL
GROUP BY veh_make_id
QUALIFY rank <= 5
