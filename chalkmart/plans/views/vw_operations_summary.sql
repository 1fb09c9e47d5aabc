SELECT
    school_year, sy_label, org_names.*, total_enrolled, attend_rate, avg_days_absent,
    pct_chronic_abs_10
FROM org_years JOIN org_names USING (org_code) JOIN years USING (school_year)
