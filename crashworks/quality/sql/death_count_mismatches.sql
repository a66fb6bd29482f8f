SELECT crash_id, unit_nbr, max(u.death_cnt) AS unit_deaths, max(p.death_cnt) AS person_deaths,
       CASE WHEN unit_deaths IS NULL THEN 'missing' ELSE 'too_low' END AS problem
FROM units u JOIN primary_person p USING (crash_id, unit_nbr)
GROUP BY crash_id, unit_nbr
HAVING person_deaths > 0 AND (unit_deaths IS NULL OR unit_deaths < person_deaths)
