WITH RECURSIVE classes AS (
    SELECT
        org_code, school_year, grade_order, sum(enrolled) AS size,
        max(school_year) OVER () AS latest
    FROM enrollment WHERE own_type = 'District'
    GROUP BY org_code, school_year, grade_order HAVING size > 0
),
ratios AS (
    SELECT now.org_code, now.grade_order, sum(now.size) / sum(prior.size) AS ratio
    FROM classes AS now JOIN classes AS prior
        ON prior.org_code = now.org_code
        AND prior.school_year = now.school_year::BIGINT - 1
        AND prior.grade_order = now.grade_order - 1
    WHERE now.grade_order BETWEEN 2 AND 13 AND now.school_year >= now.latest::BIGINT - 2
    GROUP BY ALL
),
steps(org_code, latest, ahead, grade_order, projected) AS (
    SELECT org_code, school_year, 0, grade_order, coalesce(size, 0)::DOUBLE
    FROM (
        SELECT DISTINCT org_code, school_year, unnest(range(15)) AS grade_order
        FROM classes WHERE school_year = latest
    ) LEFT JOIN classes USING (org_code, school_year, grade_order)
    UNION ALL
    SELECT
        org_code, latest, ahead + 1, grade_order,
        coalesce(
            ratio * lag(projected) OVER (PARTITION BY org_code ORDER BY grade_order), projected
        )
    FROM steps LEFT JOIN ratios USING (org_code, grade_order)
    WHERE ahead < 5
)
SELECT org_code, TRY(latest + ahead) AS school_year, grade_code, projected
FROM steps JOIN grades USING (grade_order)
WHERE ahead > 0
