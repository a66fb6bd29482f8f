SELECT crash_id, veh_make_id AS make, count(*) AS triples,
       count(*) FILTER (c.unit_nbr = p.unit_nbr AND p.unit_nbr = u.unit_nbr) AS own_triples
FROM charges c JOIN primary_person p USING (crash_id) JOIN units u USING (crash_id)
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY ALL
