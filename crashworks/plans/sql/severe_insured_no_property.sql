SELECT count(DISTINCT crash_id) AS crash_count
FROM units JOIN damages USING (crash_id)
WHERE fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND ((veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
       OR (veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND (damaged_property IS NULL OR damaged_property = 'NONE')
