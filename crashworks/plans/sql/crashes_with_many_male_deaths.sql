SELECT count(crash_id) AS crash_count
FROM (SELECT crash_id FROM primary_person WHERE prsn_gndr_id = 'MALE' GROUP BY 1 HAVING sum(death_cnt) > 2)
