WITH pairs AS (
    SELECT veh_make_id AS make, p.tot_injry_cnt, p.death_cnt,
           make_timestamp(epoch_us(greatest(u.received_ts, p.received_ts))) AS complete_ts,
           CASE WHEN complete_ts < DATE '2024-01-01' THEN 1 WHEN complete_ts < DATE '2024-07-01' THEN 2 ELSE 3 END
               AS first_load
    FROM units u JOIN primary_person p USING (crash_id)
)
SELECT load_nbr, make, count(*) AS pair_count, (sum(tot_injry_cnt) + sum(death_cnt))::BIGINT AS casualties
FROM (SELECT *, unnest(range(first_load, 4))::INTEGER AS load_nbr FROM pairs)
GROUP BY ALL
