WITH contents(subject, grain, content) AS (
    SELECT 'enrollment', [sy, org_code], [*COLUMNS(*)] FROM stg_enrollment
    UNION ALL SELECT 'attendance', [sy, org_code, attend_period, stu_grp], [*COLUMNS(*)]
    FROM stg_attendance
    UNION ALL SELECT 'staffing', [sy, org_code, jobclass_cat, jobclass], [*COLUMNS(*)]
    FROM stg_staffing
    UNION ALL SELECT 'expenditures', [sy, dist_code, ind_cat, ind_subcat], [*COLUMNS(*)]
    FROM stg_expenditures
),
grains AS (
    SELECT
        subject,
        list_count(grain) = len(grain) AS is_whole,
        count(*) AS copies,
        count(DISTINCT content) AS versions
    FROM contents GROUP BY subject, grain
)
SELECT
    subject,
    coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
    coalesce(sum(copies - 1) FILTER (is_whole), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (is_whole AND versions > 1) AS conflicting_keys,
    IF(null_key_rows = 0 AND repeated_keys = 0, 'PASS', 'FAIL') AS pass_fail
FROM subjects LEFT JOIN grains USING (subject)
GROUP BY subject
