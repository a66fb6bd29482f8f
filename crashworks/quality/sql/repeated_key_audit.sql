WITH deliveries AS (
    SELECT 'units' AS table_name, crash_id, unit_nbr, received_ts,
           json_merge_patch(to_json(u), '{"received_ts": null}') AS content
    FROM units u
    UNION ALL
    SELECT 'primary_person', crash_id, unit_nbr, received_ts, json_merge_patch(to_json(p), '{"received_ts": null}')
    FROM primary_person p
), repeated AS (
    SELECT table_name, crash_id, unit_nbr, count(*) AS row_count,
           count(DISTINCT (content, received_ts)) AS distinct_rows, list(DISTINCT content) AS contents
    FROM deliveries
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, crash_id, unit_nbr, row_count, distinct_rows, len(contents) AS versions,
       coalesce(array_to_string([
           name FOR name IN list_sort(json_keys(contents[1]))
           IF list_unique([json_extract(content, name)::VARCHAR FOR content IN contents]) > 1
       ], ','), '') AS changed_columns
FROM repeated
