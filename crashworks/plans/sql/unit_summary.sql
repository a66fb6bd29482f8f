WITH u AS (
    SELECT DISTINCT ON (crash_id, unit_nbr) crash_id, unit_nbr, veh_make_id AS make, veh_body_styl_id AS body_style
    FROM units
    ORDER BY received_ts DESC, make DESC NULLS LAST, body_style DESC NULLS LAST
), p AS (
    SELECT DISTINCT ON (crash_id, unit_nbr)
           crash_id, unit_nbr, prsn_gndr_id AS gender, drvr_lic_type_id AS license_type, drvr_zip AS zip
    FROM primary_person
    ORDER BY received_ts DESC, gender DESC NULLS LAST, license_type DESC NULLS LAST, zip DESC NULLS LAST
), c AS (
    SELECT crash_id, unit_nbr, count(DISTINCT charge) AS n FROM charges GROUP BY ALL
), r AS (
    SELECT crash_id, unit_nbr, string_agg(DISTINCT drvr_lic_restric_id, '|' ORDER BY drvr_lic_restric_id) AS labels
    FROM restrictions GROUP BY ALL
), e AS (
    SELECT crash_id, unit_nbr, string_agg(DISTINCT drvr_lic_endors_id, '|' ORDER BY drvr_lic_endors_id) AS labels
    FROM endorsements GROUP BY ALL
)
SELECT u.*, gender, license_type, zip, coalesce(c.n, 0) AS charge_count,
       r.labels AS restriction_list, e.labels AS endorsement_list
FROM u
LEFT JOIN p USING (crash_id, unit_nbr) LEFT JOIN c USING (crash_id, unit_nbr)
LEFT JOIN r USING (crash_id, unit_nbr) LEFT JOIN e USING (crash_id, unit_nbr)
WHERE u.crash_id IS NOT NULL AND u.unit_nbr IS NOT NULL
