SELECT
    school_key, date_key, student_group_key, org_code, school_year, student_group, attend_period,
    attend_rate, avg_days_absent, pct_chronic_abs_10, pct_chronic_abs_20
FROM attendance
JOIN orgs USING (org_code)
JOIN years USING (school_year)
JOIN student_groups USING (student_group)
