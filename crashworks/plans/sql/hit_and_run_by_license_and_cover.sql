WITH valid AS (
    FROM primary_person
    WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
      AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
), classed AS (
    SELECT veh_lic_state_id AS state, veh_hnr_fl,
           CASE WHEN EXISTS (FROM valid p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr) THEN 'valid'
                WHEN EXISTS (FROM primary_person p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr)
                    THEN 'other'
                ELSE 'no_person' END AS license_status,
           (fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')) IS TRUE AS insured
    FROM units u
)
SELECT state, license_status, insured, count(*) AS unit_rows, count(*) FILTER (veh_hnr_fl = 'Y') AS hit_and_runs,
       hit_and_runs / unit_rows AS rate
FROM classed
GROUP BY state, license_status, insured
