WITH rates AS (
    SELECT
        org_code,
        school_year,
        (round(avg((pct_chronic_abs_10 * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(5, 2) AS rate
    FROM all_students WHERE pct_chronic_abs_10 BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT
    dist_code,
    school_year,
    (row_number() OVER (PARTITION BY dist_code, school_year ORDER BY rate DESC, org_code))::INTEGER
        AS place,
    org_code,
    school_name,
    rate AS pct_chronic_abs_10
FROM rates JOIN schools USING (org_code)
QUALIFY place <= 10
