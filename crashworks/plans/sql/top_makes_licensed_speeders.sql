WITH offences AS (
    FROM charges JOIN units USING (crash_id, unit_nbr)
), states AS (
    SELECT veh_lic_state_id FROM offences
    WHERE upper(veh_lic_state_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
), colors AS (
    SELECT veh_color_id FROM units
    WHERE upper(veh_color_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), licensed AS (
    FROM primary_person WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
)
SELECT row_number() OVER (ORDER BY count(*) DESC, veh_make_id) AS rank, veh_make_id AS make, count(*) AS n
FROM offences SEMI JOIN licensed USING (crash_id, unit_nbr)
WHERE charge LIKE '%SPEED%' AND veh_lic_state_id IN (FROM states) AND veh_color_id IN (FROM colors)
  AND upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY veh_make_id
QUALIFY rank <= 5
