SELECT count(*) AS unit_count FROM units WHERE unit_desc_id LIKE '%MOTOR VEHICLE%'
