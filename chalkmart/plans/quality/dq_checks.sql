WITH counts AS (
    SELECT
        (SELECT count(*) FROM enrollment WHERE enrolled < 0) AS "Enrollment non-negative",
        (SELECT count(*) FROM attendance WHERE attend_rate NOT BETWEEN 0 AND 100)
            AS "Attendance rate 0-100",
        (SELECT count(*) FROM attendance WHERE pct_chronic_abs_10 NOT BETWEEN 0 AND 100)
            AS "Chronic absence 0-100",
        (SELECT count(*) FROM staffing WHERE fte_total < 0) AS "Staffing FTE non-negative",
        (SELECT count(*) FROM expenditures
            WHERE ind_subcat = 'Total Expenditures' AND ind_value <= 0)
            AS "Per-pupil spend positive",
        (SELECT count(*) FROM enrollment ANTI JOIN orgs USING (org_code))
            AS "Enrollment school FK valid",
        EXISTS (SELECT 1 FROM orgs GROUP BY org_code HAVING count(org_code) <> 1)::BIGINT
            AS "School codes unique"
)
SELECT *, IF(fail_count = 0, 'PASS', 'FAIL') AS pass_fail
FROM counts UNPIVOT (fail_count FOR check_name IN (*))
