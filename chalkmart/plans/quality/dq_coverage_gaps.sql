WITH reported AS (
    SELECT DISTINCT subject, org_code, school_year FROM staged
)
SELECT
    a.subject,
    a.org_code,
    a.school_year + 1 AS first_missing,
    min(b.school_year) - 1 AS last_missing,
    min(b.school_year)::BIGINT - a.school_year - 1 AS years_missing
FROM reported AS a JOIN reported AS b
    ON a.subject = b.subject AND a.org_code = b.org_code AND a.school_year < b.school_year
GROUP BY a.subject, a.org_code, a.school_year
HAVING years_missing > 0
