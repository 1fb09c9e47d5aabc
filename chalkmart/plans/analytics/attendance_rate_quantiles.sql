WITH spreads AS (
    SELECT
        school_year, student_group, count(*) AS n, list(attend_rate ORDER BY attend_rate) AS rates
    FROM attendance WHERE own_type = 'School' AND attend_rate BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT
    school_year, student_group, n,
    rates[(n + 9) // 10] AS p10, rates[(n + 1) // 2] AS p50, rates[(9 * n + 9) // 10] AS p90
FROM spreads
