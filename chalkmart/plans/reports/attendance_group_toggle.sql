SELECT
    dist_code,
    school_year,
    student_group,
    student_group = 'All Students' AS is_all_students,
    count(DISTINCT org_code) AS schools,
    avg(attend_rate) AS attend_rate,
    avg(pct_chronic_abs_10) AS pct_chronic_abs_10
FROM attendance JOIN schools USING (org_code)
GROUP BY ALL
