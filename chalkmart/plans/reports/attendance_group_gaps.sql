WITH rates AS (
    SELECT
        org_code, school_year, attend_period, student_group,
        (round(avg((attend_rate * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(5, 2) AS group_rate
    FROM attendance WHERE attend_rate IS NOT NULL
    GROUP BY ALL
)
SELECT part.*, whole.group_rate AS all_students_rate, part.group_rate - whole.group_rate AS gap
FROM rates AS part LEFT JOIN rates AS whole
    ON whole.student_group = 'All Students'
    AND whole.org_code = part.org_code
    AND whole.school_year = part.school_year
    AND whole.attend_period IS NOT DISTINCT FROM part.attend_period
WHERE part.student_group <> 'All Students'
