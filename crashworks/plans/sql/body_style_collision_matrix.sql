WITH keyed AS (
    SELECT crash_id, unit_nbr,
           min(veh_body_styl_id)
               FILTER (upper(veh_body_styl_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')) AS style
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
    QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
), outcomes AS (
    SELECT crash_id, unit_nbr, bool_or(tot_injry_cnt > 0 OR death_cnt > 0) AS harmed, bool_or(death_cnt > 0) AS killed
    FROM primary_person GROUP BY ALL
)
SELECT own.style AS body_style, other.style AS other_body_style, count(*) AS cases,
       count(*) FILTER (harmed) AS casualties, count(*) FILTER (killed) AS deaths, casualties / cases AS casualty_rate
FROM keyed own
LEFT JOIN outcomes USING (crash_id, unit_nbr)
JOIN keyed other ON own.crash_id = other.crash_id AND own.unit_nbr <> other.unit_nbr
WHERE own.style IS NOT NULL AND other.style IS NOT NULL
GROUP BY own.style, other.style
