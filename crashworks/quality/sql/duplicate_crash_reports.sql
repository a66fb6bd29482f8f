WITH crashes AS (
    SELECT crash_id, epoch_us(min(crash_ts)) AS micros,
           list(DISTINCT vin ORDER BY vin) FILTER (upper(vin) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE'))
               AS vins
    FROM units GROUP BY crash_id
)
SELECT a.crash_id, b.crash_id AS other_crash_id, len(a.vins) AS vehicles,
       abs(a.micros - b.micros) // 1000000 AS seconds_apart
FROM crashes a JOIN crashes b ON a.vins = b.vins AND a.crash_id < b.crash_id
WHERE abs(a.micros - b.micros) <= 3600000000
