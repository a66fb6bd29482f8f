SELECT crash_id, unit_nbr, charge, min(received_ts) AS first_received_ts
FROM charges
WHERE crash_id IS NOT NULL
GROUP BY ALL
