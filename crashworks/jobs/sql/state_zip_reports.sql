WITH zips AS (
    SELECT drvr_lic_state_id AS state, drvr_zip AS zip, count(DISTINCT crash_id) AS n
    FROM primary_person WHERE crash_id IS NOT NULL AND drvr_lic_state_id <> '' GROUP BY ALL
)
SELECT DISTINCT state, 1::BIGINT AS line_nbr, 'Crashes by Zip Code, ' || state || ':' AS line_text FROM zips
UNION ALL
SELECT state, 1 + row_number() OVER (PARTITION BY state ORDER BY n DESC, zip NULLS LAST),
       'Zip Code ' || coalesce(zip, 'None') || ': ' || n || ' crashes'
FROM zips
