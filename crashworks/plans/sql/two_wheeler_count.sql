SELECT count(*) AS unit_count FROM units WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
