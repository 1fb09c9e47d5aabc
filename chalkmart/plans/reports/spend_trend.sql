WITH totals AS (
    SELECT org_code, school_year, (sum(ind_value) * 100)::HUGEINT AS cents, count(*) AS n
    FROM expenditures WHERE ind_subcat = 'Total Expenditures' AND ind_value IS NOT NULL
    GROUP BY ALL
),
spending AS (
    SELECT
        org_code AS dist_code,
        school_year,
        (((2 * cents + sign(cents) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(18, 2)
            AS per_pupil_spend
    FROM totals
)
SELECT
    now.*,
    (now.per_pupil_spend::DECIMAL(19, 2) - prior.per_pupil_spend)::DECIMAL(19, 2) AS spend_change,
    CASE WHEN prior.per_pupil_spend > 0 THEN 100 * spend_change::DOUBLE / prior.per_pupil_spend END
        AS change_pct
FROM spending AS now LEFT JOIN spending AS prior
    ON prior.dist_code = now.dist_code AND prior.school_year = now.school_year::BIGINT - 1
