WITH pieces AS (
    SELECT crash_id, unnest(regexp_split_to_array(damaged_property, '[,;]')) AS piece FROM damages
), items AS (
    SELECT crash_id,
           regexp_replace(trim(regexp_replace(upper(piece), ' +', ' ', 'g'), ' '), '^[0-9]+ FT OF ', '') AS item
    FROM pieces
), impaired AS (
    SELECT crash_id FROM units WHERE (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')
)
SELECT item, count(*) AS mentions, count(DISTINCT crash_id) AS crashes,
       count(DISTINCT crash_id) FILTER (crash_id IN (FROM impaired)) AS alcohol_crashes
FROM items
WHERE item NOT IN ('', 'NONE', 'NA')
GROUP BY item
