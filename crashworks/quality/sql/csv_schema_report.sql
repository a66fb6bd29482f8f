WITH layouts AS (
    SELECT '/' || table_name || '.csv' AS suffix, list(column_name) AS required
    FROM information_schema.columns
    WHERE table_name IN ('units', 'primary_person', 'charges', 'damages')
      AND column_name NOT IN ('vin', 'crash_ts', 'prsn_age', 'received_ts')
    GROUP BY table_name
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
              [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] ELSE [] END AS texts
    FROM extract_lines
), headers AS (
    SELECT DISTINCT ON (file_name) file_name, required, line_text AS header, [lower(text) FOR text IN texts] AS names
    FROM split JOIN layouts ON ends_with(file_name, suffix) ORDER BY line_nbr
), records AS (
    SELECT file_name, [nullif(text, '') FOR text IN texts] AS fields
    FROM split JOIN headers USING (file_name) WHERE line_text <> header AND len(texts) = len(names)
), observed AS (
    SELECT file_name, position, bool_or(regexp_matches(text, '^0[0-9]')) AS padded,
           CASE WHEN NOT bool_and(regexp_full_match(text, '-?[0-9]+')) THEN NULL
                WHEN bool_and(try_cast(text AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint' END AS number_type
    FROM (SELECT file_name, unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM records)
    WHERE text IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT file_name, column_name, list_position(names, column_name) AS position,
           list_contains(required, column_name) AS needed
    FROM (SELECT *, unnest(list_distinct(required || names)) AS column_name FROM headers)
)
SELECT file_name, column_name,
       CASE WHEN position IS NULL THEN 'missing' WHEN needed THEN 'present' ELSE 'extra' END AS status,
       position::INTEGER AS position,
       CASE WHEN position IS NOT NULL THEN coalesce(number_type, 'string') END AS inferred_type,
       CASE WHEN position IS NOT NULL THEN number_type IS NOT NULL AND padded END AS loses_zeros
FROM named LEFT JOIN observed USING (file_name, position)
