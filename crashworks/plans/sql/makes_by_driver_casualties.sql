SELECT row_number() OVER (ORDER BY n DESC, make) AS rank, make, n
FROM (
    SELECT veh_make_id AS make, sum(coalesce(p.tot_injry_cnt, 0)::BIGINT + coalesce(p.death_cnt, 0))::BIGINT AS n
    FROM units u JOIN primary_person p USING (crash_id, unit_nbr)
    WHERE upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
    GROUP BY ALL
)
QUALIFY rank BETWEEN 3 AND 5
