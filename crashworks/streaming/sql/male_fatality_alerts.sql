SELECT crash_id, min(received_ts) FILTER (total > 2) AS alert_ts, min(received_ts) AS first_death_ts
FROM (
    SELECT crash_id, received_ts, sum(death_cnt) OVER (PARTITION BY crash_id ORDER BY received_ts) AS total
    FROM primary_person
    WHERE crash_id IS NOT NULL AND prsn_gndr_id = 'MALE' AND death_cnt > 0
)
GROUP BY crash_id
HAVING max(total) > 2
