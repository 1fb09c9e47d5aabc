WITH shown AS (
    SELECT user_name, org_code FROM access_grants JOIN orgs ON scope_code = org_code
    WHERE access_level = 'school'
    UNION
    SELECT user_name, org_code FROM access_grants JOIN orgs ON scope_code = dist_code
    WHERE access_level = 'district'
)
SELECT user_name, org_code, school_year, total_enrolled, attend_rate
FROM shown JOIN org_years USING (org_code)
