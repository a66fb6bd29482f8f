WITH u AS (
    SELECT crash_id, count(*) AS n, min(crash_ts) AS first_crash_ts, bool_or(veh_hnr_fl = 'Y') AS fled,
           bool_or(contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%') AS impaired
    FROM units GROUP BY ALL
), p AS (
    SELECT crash_id, count(*) AS n, sum(death_cnt) AS killed, sum(tot_injry_cnt) AS hurt
    FROM primary_person GROUP BY ALL
), c AS (
    SELECT crash_id, count(*) AS n, bool_or(charge LIKE '%SPEED%') AS sped FROM charges GROUP BY ALL
), d AS (
    SELECT crash_id, count(*) AS n, bool_or(damaged_property <> 'NONE') AS damaged FROM damages GROUP BY ALL
)
SELECT crash_id, coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows, coalesce(c.n, 0) AS charge_rows,
       coalesce(d.n, 0) AS damage_rows, first_crash_ts,
       coalesce(killed, 0)::BIGINT AS deaths, coalesce(hurt, 0)::BIGINT AS injuries,
       impaired IS TRUE AS alcohol, fled IS TRUE AS hit_and_run, sped IS TRUE AS speeding,
       damaged IS TRUE AS property_damaged
FROM u FULL JOIN p USING (crash_id) FULL JOIN c USING (crash_id) FULL JOIN d USING (crash_id)
WHERE crash_id IS NOT NULL
