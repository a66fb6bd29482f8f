WITH dated AS (
    SELECT crash_id, date_trunc('month', make_timestamp(epoch_us(min(crash_ts))))::DATE AS month_start,
           bool_or(death_cnt > 0) AS fatal,
           bool_or(contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%') AS alcohol
    FROM units WHERE crash_id IS NOT NULL GROUP BY crash_id
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM dated
), months AS (
    SELECT month_start, count(crash_id) AS crashes, count(*) FILTER (fatal) AS fatal_crashes,
           count(*) FILTER (alcohol) AS alcohol_crashes
    FROM calendar LEFT JOIN dated USING (month_start) GROUP BY ALL
)
SELECT *, avg(crashes) OVER (ORDER BY month_start ROWS 2 PRECEDING) AS moving_average,
       crashes - lag(crashes, 12) OVER (ORDER BY month_start) AS year_change
FROM months
