WITH holders AS (
    SELECT crash_id, unit_nbr, 'restriction' AS kind, drvr_lic_restric_id AS label FROM restrictions
    UNION
    SELECT crash_id, unit_nbr, 'endorsement', drvr_lic_endors_id FROM endorsements
), flagged AS (
    SELECT kind, label,
           EXISTS (FROM units x WHERE x.crash_id = h.crash_id AND x.unit_nbr = h.unit_nbr
                   AND (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')) AS alcohol,
           EXISTS (FROM charges x WHERE x.crash_id = h.crash_id AND x.unit_nbr = h.unit_nbr
                   AND charge LIKE '%SPEED%') AS speeding,
           EXISTS (FROM primary_person x WHERE x.crash_id = h.crash_id AND x.unit_nbr = h.unit_nbr
                   AND (tot_injry_cnt > 0 OR death_cnt > 0)) AS harmed
    FROM holders h
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
      AND upper(label) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
)
SELECT kind, label, count(*) AS drivers, count(*) FILTER (alcohol) AS alcohol_drivers,
       count(*) FILTER (speeding) AS speeding_drivers, count(*) FILTER (harmed) AS casualties
FROM flagged
GROUP BY ALL
