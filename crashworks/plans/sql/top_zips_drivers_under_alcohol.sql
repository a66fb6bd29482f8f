SELECT row_number() OVER (ORDER BY count(DISTINCT crash_id) DESC, drvr_zip) AS rank,
       drvr_zip AS zip, count(DISTINCT crash_id) AS n
FROM units JOIN primary_person USING (crash_id, unit_nbr)
WHERE (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')
  AND upper(drvr_zip) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY drvr_zip
QUALIFY rank <= 5
