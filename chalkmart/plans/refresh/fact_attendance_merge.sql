SELECT
    org_code, school_year, student_group, attend_period, attend_rate, avg_days_absent,
    pct_chronic_abs_10, pct_chronic_abs_20, update_id
FROM merged_attendance
