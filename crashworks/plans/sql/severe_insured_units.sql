SELECT crash_id, unit_nbr, veh_make_id AS make, veh_dmag_scl_1_id AS scale_1, veh_dmag_scl_2_id AS scale_2,
       ((veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
        OR (veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
       ) IS TRUE AS severe_as_text,
       (try_cast(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9]+)', 1) AS DOUBLE) > 4
        OR try_cast(regexp_extract(veh_dmag_scl_2_id, '^DAMAGED ([0-9]+)', 1) AS DOUBLE) > 4
       ) IS TRUE AS severe_as_number
FROM units
WHERE fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND (severe_as_text OR severe_as_number)
