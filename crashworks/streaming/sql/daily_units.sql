SELECT make_timestamp(epoch_us(crash_ts))::DATE AS crash_date,
       count(*) FILTER (NOT timely) AS late_rows, count(*) FILTER (timely) AS timely_rows,
       count(*) FILTER (timely AND unit_desc_id LIKE '%MOTOR VEHICLE%') AS motor_vehicles,
       count(*) FILTER (timely AND (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%'))
           AS alcohol_units,
       coalesce(sum(death_cnt) FILTER (timely), 0)::BIGINT AS deaths
FROM (SELECT *, epoch_us(received_ts) - epoch_us(crash_ts) <= 720 * 3600000000 AS timely FROM units)
WHERE crash_ts IS NOT NULL
GROUP BY crash_date
