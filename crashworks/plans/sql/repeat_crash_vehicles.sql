WITH visits AS (
    SELECT vin, crash_id, min(crash_ts) AS ts,
           bool_or(contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%') AS alcohol
    FROM units
    WHERE upper(vin) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
      AND crash_id IS NOT NULL AND crash_ts IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY vin ORDER BY ts, crash_id) AS gap FROM visits
)
SELECT vin, count(*) AS crashes, min(ts) AS first_ts, max(ts) AS last_ts, min(gap) // 1000000 AS shortest_gap_seconds,
       count(*) FILTER (gap <= 90 * 86400 * 1000000::BIGINT) AS quick_repeats,
       count(*) FILTER (alcohol) AS alcohol_crashes
FROM gaps
GROUP BY vin
HAVING count(*) > 1
