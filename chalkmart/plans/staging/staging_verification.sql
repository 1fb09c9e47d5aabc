SELECT
    subject AS table_name,
    count(staged.subject) AS row_count,
    count(DISTINCT dist_code) AS district_codes,
    count(DISTINCT sy) AS year_values,
    (SELECT count(DISTINCT raw_value) FROM uncastable AS u WHERE u.subject = subjects.subject)
        AS uncastable_values,
    CASE subject
        WHEN 'attendance' THEN count(DISTINCT stu_grp)
        WHEN 'staffing' THEN count(DISTINCT jobclass_cat)
    END AS subgroups
FROM subjects LEFT JOIN staged USING (subject)
GROUP BY subject
