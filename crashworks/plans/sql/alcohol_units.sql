SELECT crash_id, unit_nbr, contrib_factr_1_id AS factor_1, contrib_factr_2_id AS factor_2
FROM units
WHERE (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')
