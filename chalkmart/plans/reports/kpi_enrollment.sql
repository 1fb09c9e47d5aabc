WITH districts AS (
    SELECT
        dist_code, school_year, count(*) AS schools, sum(total_enrolled)::BIGINT AS total_enrolled
    FROM org_years JOIN schools USING (org_code)
    GROUP BY ALL
)
SELECT now.*, prior.total_enrolled AS prior_enrolled
FROM districts AS now LEFT JOIN districts AS prior
    ON prior.dist_code IS NOT DISTINCT FROM now.dist_code
    AND prior.school_year = now.school_year::BIGINT - 1
WHERE now.school_year = (SELECT max(school_year) FROM enrollment)
