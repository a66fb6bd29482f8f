WITH counted AS (
    SELECT DISTINCT ON (crash_id, unit_nbr, received_ts) crash_id, unit_nbr, received_ts,
           struct_pack(prsn_gndr_id, prsn_ethnicity_id, prsn_airbag_id, drvr_lic_type_id, drvr_lic_cls_id,
                       drvr_lic_state_id, drvr_zip, death_cnt, tot_injry_cnt, prsn_age) AS record
    FROM primary_person WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    ORDER BY prsn_gndr_id DESC, prsn_ethnicity_id DESC, prsn_airbag_id DESC, drvr_lic_type_id DESC,
             drvr_lic_cls_id DESC, drvr_lic_state_id DESC, drvr_zip DESC, death_cnt DESC, tot_injry_cnt DESC,
             prsn_age DESC
), opening AS (
    FROM counted QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY crash_id, unit_nbr ORDER BY received_ts)
)
SELECT crash_id, unit_nbr, (row_number() OVER history)::INTEGER AS version, received_ts AS valid_from,
       lead(received_ts) OVER history AS valid_to, record.*
FROM opening WINDOW history AS (PARTITION BY crash_id, unit_nbr ORDER BY received_ts)
