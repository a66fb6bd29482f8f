WITH states AS (
    SELECT veh_lic_state_id FROM units WHERE veh_lic_state_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
), colors AS (
    SELECT veh_color_id FROM units WHERE veh_color_id <> 'NA' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT row_number() OVER (ORDER BY count(*) DESC, veh_make_id NULLS LAST) AS rank, veh_make_id AS make, count(*) AS n
FROM charges JOIN primary_person USING (crash_id) JOIN units USING (crash_id)
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND veh_lic_state_id IN (FROM states) AND veh_color_id IN (FROM colors)
GROUP BY veh_make_id
QUALIFY rank <= 5
