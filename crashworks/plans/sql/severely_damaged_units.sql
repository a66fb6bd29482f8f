SELECT crash_id, unit_nbr, veh_dmag_scl_1_id AS scale_1, veh_dmag_scl_2_id AS scale_2
FROM units
WHERE (veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
   OR (veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
