SELECT drvr_zip AS zip, veh_make_id AS make, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY drvr_zip) AS share
FROM units JOIN primary_person USING (crash_id, unit_nbr)
WHERE upper(drvr_zip) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
  AND upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY drvr_zip, veh_make_id
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, make) = 1
