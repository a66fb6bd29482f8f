WITH RECURSIVE harmed AS (
    SELECT DISTINCT crash_id FROM primary_person WHERE crash_id IS NOT NULL AND (tot_injry_cnt > 0 OR death_cnt > 0)
), items AS (
    SELECT DISTINCT crash_id, kind || '=' || label AS item
    FROM (
        SELECT crash_id, unnest(['factor', 'factor', 'style', 'cover']) AS kind,
               unnest([contrib_factr_1_id, contrib_factr_2_id, veh_body_styl_id, fin_resp_type_id]) AS label
        FROM units SEMI JOIN harmed USING (crash_id)
    )
    WHERE label <> 'NONE' AND upper(label) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
), grown AS (
    SELECT crash_id, []::VARCHAR[] AS members FROM harmed
    UNION ALL
    SELECT crash_id, list_append(members, item)
    FROM grown JOIN items USING (crash_id)
    WHERE item > coalesce(members[-1], '')
    QUALIFY 100 * count(*) OVER (PARTITION BY members, item) >= greatest(1000, (SELECT count(*) FROM harmed))
)
SELECT array_to_string(members, '|') AS pattern, len(members)::INTEGER AS item_count, count(*) AS crashes,
       count(*) / (SELECT count(*) FROM harmed) AS support
FROM grown
WHERE len(members) > 0
GROUP BY members
