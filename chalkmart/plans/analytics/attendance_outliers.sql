WITH centred AS (
    SELECT
        org_code, school_year, attend_period, student_group, attend_rate,
        quantile_disc(attend_rate, 0.5) OVER peers AS median_rate
    FROM attendance WHERE own_type = 'School' AND attend_rate BETWEEN 0 AND 100
    WINDOW peers AS (PARTITION BY school_year, attend_period, student_group)
)
SELECT *, quantile_disc(abs(attend_rate - median_rate)::DECIMAL(5, 2), 0.5) OVER (
    PARTITION BY school_year, attend_period, student_group
) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(attend_rate - median_rate) > 6 * median_deviation
