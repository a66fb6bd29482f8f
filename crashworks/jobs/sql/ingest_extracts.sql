WITH layouts AS (
    SELECT '/' || table_name || '.csv' AS suffix, list(column_name ORDER BY column_name) AS required,
           list({'name': column_name, 'wide': data_type = 'BIGINT'}) FILTER (data_type <> 'VARCHAR') AS integers
    FROM information_schema.columns
    WHERE table_name IN ('units', 'primary_person', 'charges', 'damages')
      AND column_name NOT IN ('vin', 'crash_ts', 'prsn_age', 'received_ts')
    GROUP BY table_name
), split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS valid,
           [nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM extract_lines
), headers AS (
    SELECT DISTINCT ON (file_name) file_name, integers, line_text AS header, [lower(name) FOR name IN fields] AS names,
           list_sort([name FOR name IN names IF list_contains(required, name)]) = required AS accepted
    FROM split JOIN layouts ON ends_with(file_name, suffix) ORDER BY line_nbr
), judged AS (
    SELECT file_name, accepted, accepted AND valid AND line_text <> header AND len(fields) = len(names) AS loads,
           [{'text': fields[list_position(names, c.name)], 'wide': c.wide} FOR c IN integers] AS numbers
    FROM split JOIN headers USING (file_name)
)
SELECT file_name, accepted, count(*) FILTER (loads) AS loaded, count(*) FILTER (NOT loads) - 1 AS quarantined,
       coalesce(sum(len([
           n FOR n IN numbers
           IF n.text IS NOT NULL AND (NOT regexp_full_match(n.text, '-?[0-9]+') OR try_cast(n.text AS BIGINT) IS NULL
                                      OR (NOT n.wide AND try_cast(n.text AS INTEGER) IS NULL))
       ])) FILTER (loads), 0)::BIGINT AS bad_numbers
FROM judged
GROUP BY file_name, accepted
