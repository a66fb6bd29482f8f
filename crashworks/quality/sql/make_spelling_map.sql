WITH makes AS (
    SELECT veh_make_id AS make, count(*) AS unit_rows, trim(upper(veh_make_id), ' ') AS cleaned
    FROM units
    WHERE trim(upper(veh_make_id), ' ') NOT IN ('', 'NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
    GROUP BY veh_make_id
), forms AS (
    SELECT cleaned AS form, sum(unit_rows) AS weight,
           [left(cleaned, i - 1) || substring(cleaned, i + 1) FOR i IN range(1, length(cleaned) + 1)] AS shortened
    FROM makes GROUP BY cleaned
), standards AS (
    SELECT a.form AS cleaned, first(b.form ORDER BY b.weight DESC, b.form) AS standard
    FROM forms a JOIN forms b ON b.weight >= 20 * a.weight
    WHERE list_contains(a.shortened, b.form) OR list_contains(b.shortened, a.form)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
    GROUP BY a.form
)
SELECT make, unit_rows, cleaned, coalesce(standard, cleaned) AS standard_make
FROM makes LEFT JOIN standards USING (cleaned)
