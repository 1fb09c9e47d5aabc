WITH staff AS (
    SELECT org_code, school_year, sum(fte_total)::DECIMAL(20, 1) AS fte_total
    FROM staffing WHERE is_all AND fte_total IS NOT NULL
    GROUP BY ALL
)
SELECT
    org_code, school_year, total_enrolled, fte_total,
    CASE WHEN fte_total > 0 THEN total_enrolled / fte_total::DOUBLE END AS students_per_fte
FROM org_years FULL JOIN staff USING (org_code, school_year)
