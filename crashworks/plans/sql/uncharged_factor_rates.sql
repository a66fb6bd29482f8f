WITH shown AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id AS state, factor
    FROM (SELECT *, unnest(['speed', 'alcohol']) AS factor FROM units)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
      AND (contains(upper(contrib_factr_1_id), upper(factor)) OR contains(upper(contrib_factr_2_id), upper(factor)))
), charged AS (
    SELECT crash_id, unit_nbr, 'speed' AS factor FROM charges WHERE upper(charge) LIKE '%SPEED%'
    UNION
    SELECT crash_id, unit_nbr, 'alcohol' FROM charges WHERE regexp_matches(upper(charge), 'DWI|INTOX|ALCOHOL')
)
SELECT state, factor, count(*) AS unit_count, count(*) FILTER (charged.factor IS NULL) AS uncharged,
       uncharged / unit_count AS uncharged_rate
FROM shown LEFT JOIN charged USING (crash_id, unit_nbr, factor)
GROUP BY state, factor
