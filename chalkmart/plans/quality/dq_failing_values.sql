WITH offenders(check_name, org_code, school_year, bad_value) AS (
    SELECT 'Enrollment non-negative', org_code, school_year, enrolled::VARCHAR
    FROM enrollment WHERE enrolled < 0
    UNION ALL SELECT 'Attendance rate 0-100', org_code, school_year, attend_rate::VARCHAR
    FROM attendance WHERE attend_rate NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'Chronic absence 0-100', org_code, school_year, pct_chronic_abs_10::VARCHAR
    FROM attendance WHERE pct_chronic_abs_10 NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'Staffing FTE non-negative', org_code, school_year, fte_total::VARCHAR
    FROM staffing WHERE fte_total < 0
    UNION ALL SELECT 'Per-pupil spend positive', org_code, school_year, ind_value::VARCHAR
    FROM expenditures WHERE ind_subcat = 'Total Expenditures' AND ind_value <= 0
)
SELECT check_name, org_code, school_name, school_year, bad_value
FROM offenders JOIN org_names USING (org_code)
