SELECT count(*) AS make_count
FROM (
    SELECT DISTINCT veh_make_id
    FROM units JOIN primary_person USING (crash_id)
    WHERE veh_hnr_fl = 'Y'
      AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
      AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
)
