WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS valid,
           [nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM extract_lines WHERE ends_with(file_name, '/primary_person.csv')
), headers AS (
    SELECT DISTINCT ON (file_name) file_name, line_text AS header, [lower(name) FOR name IN fields] AS names
    FROM split ORDER BY line_nbr
), records AS (
    SELECT file_name, line_nbr,
           ['crash_id', 'unit_nbr', 'prsn_gndr_id', 'prsn_ethnicity_id', 'prsn_airbag_id', 'drvr_lic_type_id',
            'drvr_lic_cls_id', 'drvr_lic_state_id', 'drvr_zip', 'death_cnt', 'tot_injry_cnt'] AS required,
           [fields[list_position(names, name)] FOR name IN required] AS texts
    FROM split JOIN headers USING (file_name)
    WHERE valid AND line_text <> header AND len(fields) = len(names)
      AND list_sort([name FOR name IN names IF list_contains(required, name)]) = list_sort(required)
)
SELECT file_name, line_nbr, try_cast(numbers[1] AS BIGINT) AS crash_id, try_cast(numbers[2] AS INTEGER) AS unit_nbr,
       texts[3] AS prsn_gndr_id, texts[4] AS prsn_ethnicity_id, texts[5] AS prsn_airbag_id,
       texts[6] AS drvr_lic_type_id, texts[7] AS drvr_lic_cls_id, texts[8] AS drvr_lic_state_id, texts[9] AS drvr_zip,
       try_cast(numbers[10] AS INTEGER) AS death_cnt, try_cast(numbers[11] AS INTEGER) AS tot_injry_cnt
FROM (SELECT *, [regexp_extract(text, '^-?[0-9]+$') FOR text IN texts] AS numbers FROM records)
