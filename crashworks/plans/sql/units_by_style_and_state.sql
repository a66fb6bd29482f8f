SELECT veh_body_styl_id AS body_style, veh_lic_state_id AS state, count(*) AS n FROM units GROUP BY ALL
