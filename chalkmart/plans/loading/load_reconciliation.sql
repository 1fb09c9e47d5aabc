SELECT
    subject,
    school_year,
    CASE
        WHEN school_year IS NULL THEN 'bad year'
        WHEN school_key IS NULL THEN 'no org'
        WHEN subject = 'attendance' AND stu_grp IS NULL THEN 'no subgroup'
        WHEN subject = 'staffing' AND jobclass_cat || jobclass IS NULL THEN 'no subgroup'
        WHEN subject = 'enrollment' AND list_count(pupils) = 0 THEN 'no grade cell'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count
FROM staged LEFT JOIN orgs USING (org_code)
GROUP BY ALL
