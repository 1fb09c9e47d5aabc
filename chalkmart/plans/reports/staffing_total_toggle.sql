SELECT
    dist_code,
    school_year,
    is_all,
    jobclass_cat,
    count(DISTINCT org_code) AS schools,
    sum(fte_total)::DECIMAL(20, 1) AS fte_total
FROM staffing JOIN schools USING (org_code)
GROUP BY ALL
