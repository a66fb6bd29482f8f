SELECT *
FROM (
    SELECT crash_id, unit_nbr, drvr_zip, received_ts, concat_ws(',',
        CASE WHEN crash_id IS NULL OR unit_nbr IS NULL THEN 'missing_key'
             WHEN NOT EXISTS (FROM units u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr)
                 THEN 'no_unit' END,
        CASE WHEN death_cnt < 0 OR tot_injry_cnt < 0 THEN 'bad_count' END,
        CASE WHEN prsn_age < 0 OR prsn_age > 120 THEN 'bad_age' END,
        CASE WHEN upper(drvr_zip) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
                  AND NOT regexp_full_match(drvr_zip, '[0-9]{5}(-[0-9]{4})?') THEN 'bad_zip' END) AS reasons
    FROM primary_person p
)
WHERE reasons <> ''
