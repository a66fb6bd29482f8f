SELECT veh_make_id AS make,
       count(*) FILTER (prsn_airbag_id LIKE 'DEPLOYED%') AS deployed_n,
       count(*) FILTER (prsn_airbag_id = 'NOT DEPLOYED') AS undeployed_n,
       count(*) FILTER (prsn_airbag_id LIKE 'DEPLOYED%' AND p.death_cnt > 0) AS deployed_deaths,
       count(*) FILTER (prsn_airbag_id = 'NOT DEPLOYED' AND p.death_cnt > 0) AS undeployed_deaths,
       CASE WHEN undeployed_n > 0 AND deployed_deaths > 0
            THEN (undeployed_deaths / undeployed_n) / (deployed_deaths / deployed_n) END AS risk_ratio
FROM units u JOIN primary_person p USING (crash_id, unit_nbr)
WHERE upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY veh_make_id
HAVING deployed_n + undeployed_n > 0
