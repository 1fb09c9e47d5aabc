WITH districts AS (
    SELECT
        dist_code,
        school_year,
        sum(total_enrolled)::BIGINT AS total_enrolled,
        avg(attend_rate) AS attend_rate
    FROM org_years JOIN schools USING (org_code)
    GROUP BY ALL
)
SELECT
    now.*,
    now.total_enrolled - prior.total_enrolled AS enrolled_change,
    prior.attend_rate AS prior_attend_rate
FROM districts AS now LEFT JOIN districts AS prior
    ON prior.dist_code IS NOT DISTINCT FROM now.dist_code
    AND prior.school_year = now.school_year::BIGINT - 1
