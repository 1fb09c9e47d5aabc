WITH earlier AS (
    SELECT org_code, school_year, grade_code, sum(enrolled)::BIGINT AS old_enrolled
    FROM enrollment GROUP BY ALL
),
later AS (
    SELECT org_code, school_year, grade_code, sum(enrolled)::BIGINT AS new_enrolled
    FROM refreshed_enrollment GROUP BY ALL
)
SELECT *, CASE
    WHEN old_enrolled IS NULL THEN 'added'
    WHEN new_enrolled IS NULL THEN 'removed'
    ELSE 'changed'
END AS change_type
FROM earlier FULL JOIN later USING (org_code, school_year, grade_code)
WHERE old_enrolled IS DISTINCT FROM new_enrolled
