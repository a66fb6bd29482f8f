SELECT count(*) AS unit_count
FROM units
SEMI JOIN (
    FROM primary_person
    WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
      AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
) USING (crash_id, unit_nbr)
WHERE veh_hnr_fl = 'Y'
