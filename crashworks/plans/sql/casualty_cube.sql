SELECT grouping(veh_make_id, veh_body_styl_id, veh_lic_state_id)::INTEGER AS rolled_up,
       veh_make_id AS make, veh_body_styl_id AS body_style, veh_lic_state_id AS state,
       count(*) AS unit_rows, count(DISTINCT crash_id) AS crashes, coalesce(sum(death_cnt), 0)::BIGINT AS deaths
FROM units
GROUP BY CUBE (veh_make_id, veh_body_styl_id, veh_lic_state_id)
HAVING count(*) > 0
