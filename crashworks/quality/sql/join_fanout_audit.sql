WITH crashes AS (
    SELECT count(*) AS u,
           (SELECT count(*) FROM primary_person x WHERE x.crash_id = k.crash_id) AS p,
           (SELECT count(*) FROM charges x WHERE x.crash_id = k.crash_id) AS c,
           (SELECT count(*) FROM units x JOIN primary_person USING (crash_id, unit_nbr)
            WHERE x.crash_id = k.crash_id) AS own
    FROM units k WHERE crash_id IS NOT NULL GROUP BY crash_id
)
SELECT u AS unit_rows, count(*) AS crashes, sum(p)::BIGINT AS person_rows, sum(c)::BIGINT AS charge_rows,
       sum(u * p)::BIGINT AS pair_rows, sum(u * p * c)::BIGINT AS triple_rows, sum(own)::BIGINT AS own_pair_rows
FROM crashes
GROUP BY u
