SELECT row_number() OVER (ORDER BY count(*) DESC, drvr_zip) AS rank, drvr_zip AS zip, count(*) AS n
FROM units JOIN primary_person USING (crash_id)
WHERE (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%') AND drvr_zip IS NOT NULL
GROUP BY drvr_zip
QUALIFY rank <= 5
