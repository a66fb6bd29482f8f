WITH checked AS (
    SELECT 'primary_person' AS table_name, crash_id, unit_nbr FROM primary_person
    UNION ALL SELECT 'charges', crash_id, unit_nbr FROM charges
    UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM restrictions
    UNION ALL SELECT 'endorsements', crash_id, unit_nbr FROM endorsements
    UNION ALL SELECT 'damages', crash_id, NULL FROM damages
), judged AS (
    SELECT *,
           CASE WHEN crash_id IS NULL OR (table_name <> 'damages' AND unit_nbr IS NULL) THEN 'null_key'
                WHEN NOT EXISTS (FROM units u WHERE u.crash_id = c.crash_id) THEN 'no_crash'
                WHEN table_name <> 'damages'
                     AND NOT EXISTS (FROM units u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr)
                    THEN 'no_unit' END AS problem
    FROM checked c
)
SELECT *, count(*) AS row_count FROM judged WHERE problem IS NOT NULL GROUP BY ALL
