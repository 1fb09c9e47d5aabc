SELECT
    subject,
    column_name,
    count(staged_cells.subject) - count(cell) AS fail_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    IF(fail_count = 0, 'PASS', 'FAIL') AS pass_fail
FROM staged_columns LEFT JOIN staged_cells USING (subject, column_name)
WHERE column_name IN ('sy', 'org_code', 'stu_grp', 'jobclass_cat', 'jobclass')
    OR (subject = 'expenditures' AND column_name = 'dist_code')
GROUP BY subject, column_name
