SELECT crash_id, unit_nbr, veh_make_id AS make, veh_body_styl_id AS body_style, veh_color_id AS color,
       veh_lic_state_id AS state, death_cnt AS deaths, (death_cnt > 0) IS TRUE AS fatal
FROM units
