SELECT row_number() OVER (ORDER BY count(*) DESC, veh_lic_state_id) AS rank, veh_lic_state_id AS state, count(*) AS n
FROM units
WHERE veh_lic_state_id IS NOT NULL
GROUP BY veh_lic_state_id
QUALIFY rank <= 25
