SELECT crash_id, unit_nbr, veh_make_id AS make, veh_color_id AS color
FROM units
WHERE veh_make_id IS NOT NULL AND (veh_color_id IS NULL OR veh_color_id = 'NA')
