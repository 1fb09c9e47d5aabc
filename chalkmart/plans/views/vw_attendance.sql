SELECT
    school_year, sy_label, org_names.*, student_group, is_all_students, attend_period, attend_rate,
    avg_days_absent, pct_chronic_abs_10, pct_chronic_abs_20
FROM attendance
JOIN org_names USING (org_code)
JOIN years USING (school_year)
JOIN student_groups USING (student_group)
