SELECT drvr_lic_state_id AS state, (sum(tot_injry_cnt) + sum(death_cnt))::BIGINT AS casualties
FROM primary_person
GROUP BY ALL
