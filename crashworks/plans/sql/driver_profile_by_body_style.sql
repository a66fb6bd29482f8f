SELECT veh_body_styl_id AS body_style, prsn_ethnicity_id AS ethnicity, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY veh_body_styl_id) AS share,
       count(*) FILTER (prsn_gndr_id = 'MALE') AS males, count(*) FILTER (prsn_gndr_id = 'FEMALE') AS females,
       median(prsn_age::DOUBLE) FILTER (prsn_age BETWEEN 0 AND 120) AS median_age
FROM units JOIN primary_person USING (crash_id, unit_nbr)
WHERE upper(veh_body_styl_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
  AND upper(prsn_ethnicity_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
GROUP BY veh_body_styl_id, prsn_ethnicity_id
