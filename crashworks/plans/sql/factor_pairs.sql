WITH crashes AS (
    SELECT crash_id, bool_or(death_cnt > 0) AS fatal FROM units WHERE crash_id IS NOT NULL GROUP BY ALL
), factors AS (
    SELECT crash_id, factor, count(*) OVER (PARTITION BY factor) AS frequency
    FROM (SELECT DISTINCT crash_id, unnest([contrib_factr_1_id, contrib_factr_2_id]) AS factor FROM units)
    WHERE crash_id IS NOT NULL AND factor <> 'NONE'
      AND upper(factor) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
)
SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes, count(*) FILTER (fatal) AS fatal_crashes,
       count(*) * (SELECT count(*) FROM crashes) / (a.frequency * b.frequency) AS lift
FROM factors a JOIN factors b USING (crash_id) JOIN crashes USING (crash_id)
WHERE a.factor < b.factor
GROUP BY a.factor, b.factor, a.frequency, b.frequency
