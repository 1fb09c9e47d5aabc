WITH limits AS (
    SELECT *, CASE
        WHEN column_name = 'sy' THEN 10
        WHEN column_name IN ('org_type', 'ind_value', 'ind_value_type') THEN 50
        WHEN column_name = 'stu_grp' THEN 100
        WHEN regexp_matches(column_name, '_name$|^jobclass|cat$') THEN 200
        WHEN column_name = 'district_and_school' THEN 400
        ELSE 20
    END AS max_length
    FROM staged_columns
)
SELECT
    subject,
    column_name,
    max_length,
    max(length(cell))::INTEGER AS longest,
    count(*) FILTER (length(cell) > max_length) AS fail_count,
    IF(fail_count = 0, 'PASS', 'FAIL') AS pass_fail
FROM limits LEFT JOIN staged_cells USING (subject, column_name)
GROUP BY subject, column_name, max_length
