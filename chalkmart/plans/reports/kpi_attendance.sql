SELECT
    dist_code,
    school_year,
    count(DISTINCT org_code) AS schools,
    avg(attend_rate) AS attend_rate,
    avg(pct_chronic_abs_10) AS pct_chronic_abs_10
FROM all_students JOIN schools USING (org_code)
WHERE school_year = (SELECT max(school_year) FROM all_students)
GROUP BY ALL
