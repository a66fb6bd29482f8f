WITH states AS (
    SELECT veh_lic_state_id, row_number() OVER (ORDER BY count(*) DESC, veh_lic_state_id) AS state_rank
    FROM units WHERE veh_lic_state_id IS NOT NULL GROUP BY 1
), colors AS (
    SELECT veh_color_id, row_number() OVER (ORDER BY count(*) DESC, veh_color_id) AS color_rank
    FROM units WHERE veh_color_id <> 'NA' GROUP BY 1
)
SELECT crash_id, unit_nbr, veh_make_id AS make, veh_lic_state_id AS state, veh_color_id AS color, state_rank, color_rank
FROM units JOIN states USING (veh_lic_state_id) JOIN colors USING (veh_color_id)
WHERE state_rank <= 25 AND color_rank <= 10
