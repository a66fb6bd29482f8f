SELECT count(DISTINCT crash_id) AS crash_count
FROM units ANTI JOIN (FROM damages WHERE damaged_property <> 'NONE') USING (crash_id)
WHERE fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND (try_cast(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9]+)', 1) AS DOUBLE) > 4
       OR try_cast(regexp_extract(veh_dmag_scl_2_id, '^DAMAGED ([0-9]+)', 1) AS DOUBLE) > 4)
