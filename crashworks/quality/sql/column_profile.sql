WITH cells AS (
    SELECT 'units' AS table_name, column_name, value
    FROM units UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        unit_desc_id, veh_make_id, veh_body_styl_id, veh_color_id, veh_lic_state_id, veh_hnr_fl, contrib_factr_1_id,
        contrib_factr_2_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id, fin_resp_type_id, vin))
    UNION ALL
    SELECT 'primary_person', column_name, value
    FROM primary_person UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        prsn_gndr_id, prsn_ethnicity_id, prsn_airbag_id, drvr_lic_type_id, drvr_lic_cls_id,
        drvr_lic_state_id, drvr_zip))
    UNION ALL SELECT 'charges', 'charge', charge FROM charges
    UNION ALL SELECT 'damages', 'damaged_property', damaged_property FROM damages
), counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
), text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('units', 'primary_person', 'charges', 'damages') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(n) FILTER (upper(value) IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')), 0)::BIGINT
           AS placeholders,
       count(n) AS distinct_values, any_value(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM text_columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
