WITH totals AS (
    SELECT org_code, school_year, sum(enrolled)::BIGINT AS total_enrolled
    FROM refreshed_enrollment GROUP BY ALL
),
rates AS (
    SELECT org_code, school_year, avg(attend_rate) AS attend_rate
    FROM merged_attendance WHERE student_group = 'All Students' GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN rates USING (org_code, school_year)
