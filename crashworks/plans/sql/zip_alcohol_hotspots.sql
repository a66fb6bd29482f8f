WITH zips AS (
    SELECT left(drvr_zip, 5) AS zip, count(DISTINCT crash_id) AS crashes,
           count(DISTINCT crash_id) FILTER (contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')
               AS alcohol_crashes
    FROM primary_person LEFT JOIN units USING (crash_id, unit_nbr)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND regexp_matches(drvr_zip, '^[0-9]{5}')
    GROUP BY ALL
), rated AS (
    SELECT *, sum(alcohol_crashes) OVER () / sum(crashes) OVER () AS overall FROM zips
)
SELECT zip, crashes, alcohol_crashes, (alcohol_crashes + 50 * overall) / (crashes + 50) AS smoothed_rate,
       smoothed_rate / nullif(overall, 0) AS relative_rate, row_number() OVER (ORDER BY smoothed_rate DESC, zip) AS rank
FROM rated
