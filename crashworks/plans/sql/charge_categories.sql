WITH keywords (category, pattern) AS (
    VALUES ('speeding', 'SPEED'), ('alcohol', 'DWI|INTOX|ALCOHOL'), ('insurance', 'INSURANCE'),
           ('license', 'LICENSE'), ('hit_and_run', 'SCENE')
)
SELECT coalesce(keywords.category, CASE WHEN charge IS NULL THEN 'missing' ELSE 'other' END) AS category,
       count(*) AS charge_rows, count(DISTINCT crash_id) AS crashes, count(DISTINCT charge) AS wordings,
       count(*) FILTER (NOT regexp_matches(charge, pattern)) AS case_misses
FROM charges LEFT JOIN keywords ON regexp_matches(upper(charge), pattern)
GROUP BY 1
