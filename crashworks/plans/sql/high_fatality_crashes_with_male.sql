SELECT count(DISTINCT crash_id) AS crash_count
FROM units u JOIN primary_person p USING (crash_id)
WHERE u.death_cnt > 2 AND prsn_gndr_id = 'MALE'
