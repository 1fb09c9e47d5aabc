SELECT
    dist_code, org_code, school_name, school_year, total_enrolled, attend_rate,
    (rank() OVER (PARTITION BY dist_code ORDER BY total_enrolled DESC))::INTEGER AS size_rank
FROM org_years JOIN schools USING (org_code)
WHERE school_year = (SELECT max(school_year) FROM enrollment)
