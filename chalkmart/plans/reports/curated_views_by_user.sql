WITH shown AS (
    SELECT user_name, org_code FROM access_grants JOIN orgs ON scope_code = org_code
    WHERE access_level = 'school'
    UNION
    SELECT user_name, org_code FROM access_grants JOIN orgs ON scope_code = dist_code
    WHERE access_level = 'district'
),
view_names(view_name) AS (
    VALUES ('vw_enrollment'), ('vw_enrollment_by_school'), ('vw_attendance'), ('vw_staffing'),
        ('vw_expenditures'), ('vw_operations_summary')
),
view_rows AS (
    SELECT 'vw_enrollment' AS view_name, org_code FROM enrollment
    UNION ALL SELECT 'vw_enrollment_by_school', org_code FROM org_years
    UNION ALL SELECT 'vw_attendance', org_code FROM attendance
    UNION ALL SELECT 'vw_staffing', org_code FROM staffing
    UNION ALL SELECT 'vw_expenditures', org_code FROM expenditures
    UNION ALL SELECT 'vw_operations_summary', org_code FROM org_years
)
SELECT
    user_name,
    view_name,
    count(org_code) AS visible_rows,
    count(DISTINCT org_code) AS visible_orgs
FROM (SELECT DISTINCT user_name, view_name FROM access_grants, view_names)
LEFT JOIN (shown JOIN view_rows USING (org_code)) USING (user_name, view_name)
GROUP BY ALL
