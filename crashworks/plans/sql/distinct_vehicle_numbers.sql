SELECT count(*) AS vin_count FROM (SELECT DISTINCT vin FROM units)
