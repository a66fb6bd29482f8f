SELECT row_number() OVER (ORDER BY count(*) DESC, veh_make_id NULLS LAST) AS rank, veh_make_id AS make, count(*) AS n
FROM units
GROUP BY veh_make_id
QUALIFY rank BETWEEN 6 AND 20
