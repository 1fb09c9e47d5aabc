WITH classes AS (
    SELECT org_code, school_year, grade_code, grade_order, sum(enrolled)::BIGINT AS enrolled
    FROM enrollment WHERE grade_code <> 'SP'
    GROUP BY ALL
)
SELECT
    now.* EXCLUDE (grade_order),
    prior.enrolled AS prior_enrolled,
    now.enrolled / prior.enrolled AS progression
FROM classes AS now JOIN classes AS prior
    ON prior.org_code = now.org_code
    AND prior.school_year = now.school_year::BIGINT - 1
    AND prior.grade_order = now.grade_order - 1
WHERE prior.enrolled > 0
