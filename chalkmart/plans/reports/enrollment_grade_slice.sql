WITH slices AS (
    SELECT dist_code, school_year, grade_code, grade_order, sum(enrolled)::BIGINT AS enrolled
    FROM enrollment JOIN schools USING (org_code)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(enrolled) OVER year > 0 THEN enrolled / sum(enrolled) OVER year END AS share
FROM slices
WINDOW year AS (PARTITION BY dist_code, school_year)
