WITH offenders(issue, org_code, school_year, bad_value) AS (
    SELECT 'Negative enrollment', org_code, school_year, enrolled::VARCHAR
    FROM enrollment WHERE enrolled < 0
    UNION ALL SELECT 'Attendance rate out of range', org_code, school_year, attend_rate::VARCHAR
    FROM attendance WHERE attend_rate NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'Negative FTE', org_code, school_year, fte_total::VARCHAR
    FROM staffing WHERE fte_total < 0
)
SELECT issue, school_name, school_year, bad_value FROM offenders JOIN org_names USING (org_code)
