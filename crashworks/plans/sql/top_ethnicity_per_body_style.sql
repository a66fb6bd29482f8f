SELECT veh_body_styl_id AS body_style, prsn_ethnicity_id AS ethnicity
FROM units JOIN primary_person USING (crash_id)
GROUP BY veh_body_styl_id, prsn_ethnicity_id
QUALIFY row_number() OVER (PARTITION BY body_style ORDER BY count(*) DESC, ethnicity NULLS LAST) = 1
