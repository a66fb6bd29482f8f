WITH pairs AS (
    SELECT veh_make_id AS make, u.unit_nbr = p.unit_nbr AS own,
           coalesce(p.tot_injry_cnt, 0)::BIGINT + coalesce(p.death_cnt, 0) AS casualties
    FROM units u JOIN primary_person p USING (crash_id)
    WHERE upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
), makes AS (
    SELECT make, sum(casualties)::BIGINT AS crash_casualties,
           coalesce(sum(casualties) FILTER (own), 0)::BIGINT AS own_casualties
    FROM pairs GROUP BY make
)
SELECT *, row_number() OVER (ORDER BY crash_casualties DESC, make) AS crash_rank,
       row_number() OVER (ORDER BY own_casualties DESC, make) AS own_rank, crash_rank - own_rank AS rank_shift
FROM makes
