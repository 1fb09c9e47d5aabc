SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim.date', 'sy_label', sy_label, 9 FROM years
    UNION ALL SELECT 'dim.school', 'org_code', org_code, 20 FROM orgs
    UNION ALL SELECT 'dim.school', 'dist_code', dist_code, 20 FROM orgs
    UNION ALL SELECT 'dim.school', 'org_type', org_type, 50 FROM orgs
    UNION ALL SELECT 'dim.school', 'org_name', org_name, 200 FROM orgs
    UNION ALL SELECT 'dim.school', 'dist_name', dist_name, 200 FROM orgs
    UNION ALL SELECT 'dim.student_group', 'student_group', student_group, 100 FROM student_groups
    UNION ALL SELECT 'dim.jobclass', 'jobclass_cat', jobclass_cat, 200 FROM job_classes
    UNION ALL SELECT 'dim.jobclass', 'jobclass', jobclass, 200 FROM job_classes
    UNION ALL SELECT 'fact.attendance', 'attend_period', attend_period, 20 FROM attendance
    UNION ALL SELECT 'fact.expenditures', 'ind_cat', ind_cat, 200 FROM expenditures
    UNION ALL SELECT 'fact.expenditures', 'ind_subcat', ind_subcat, 200 FROM expenditures
    UNION ALL SELECT 'fact.expenditures', 'ind_value_type', ind_value_type, 50 FROM expenditures
) AS cells(obj, column_name, bad_value, max_length)
WHERE length(bad_value) > max_length
GROUP BY ALL
