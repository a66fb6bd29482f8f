SELECT veh_make_id AS make, veh_color_id AS color, count(*) AS n
FROM units
GROUP BY veh_make_id, veh_color_id
QUALIFY row_number() OVER (PARTITION BY make ORDER BY n DESC, color NULLS LAST) = 1
