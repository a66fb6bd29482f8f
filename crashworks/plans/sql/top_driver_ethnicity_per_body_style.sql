SELECT veh_body_styl_id AS body_style, prsn_ethnicity_id AS ethnicity
FROM units JOIN primary_person USING (crash_id, unit_nbr)
WHERE upper(veh_body_styl_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
  AND upper(prsn_ethnicity_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY veh_body_styl_id, prsn_ethnicity_id
QUALIFY row_number() OVER (PARTITION BY body_style ORDER BY count(*) DESC, ethnicity) = 1
