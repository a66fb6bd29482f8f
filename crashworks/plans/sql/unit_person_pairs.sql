SELECT crash_id, u.unit_nbr, veh_make_id AS make, veh_body_styl_id AS body_style, u.death_cnt AS unit_deaths,
       p.unit_nbr AS person_unit_nbr, prsn_gndr_id AS gender, p.death_cnt AS person_deaths,
       (u.unit_nbr = p.unit_nbr) IS TRUE AS own_unit
FROM units u JOIN primary_person p USING (crash_id)
