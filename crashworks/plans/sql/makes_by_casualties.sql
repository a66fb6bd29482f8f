SELECT row_number() OVER (ORDER BY n DESC NULLS LAST, make NULLS LAST) AS rank, make, n
FROM (
    SELECT veh_make_id AS make, (sum(p.tot_injry_cnt) + sum(p.death_cnt))::BIGINT AS n
    FROM units u JOIN primary_person p USING (crash_id)
    GROUP BY ALL
)
QUALIFY rank BETWEEN 3 AND 5
