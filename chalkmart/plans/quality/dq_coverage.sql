SELECT
    subject,
    min(school_year) AS first_year,
    max(school_year) AS last_year,
    count(DISTINCT school_year) AS years_covered
FROM subjects LEFT JOIN facts USING (subject)
GROUP BY subject
