SELECT crash_id, unit_nbr, veh_make_id AS make, drvr_zip AS zip,
       u.received_ts AS unit_received_ts, p.received_ts AS person_received_ts
FROM units u JOIN primary_person p USING (crash_id, unit_nbr)
WHERE veh_hnr_fl = 'Y'
  AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
  AND abs(epoch_us(u.received_ts) - epoch_us(p.received_ts)) <= 168 * 3600000000
