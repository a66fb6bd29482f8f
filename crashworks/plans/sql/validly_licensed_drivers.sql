SELECT crash_id, unit_nbr, drvr_lic_type_id AS license_type, drvr_lic_cls_id AS license_class,
       drvr_lic_state_id AS state
FROM primary_person
WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
