WITH repaired AS (
    SELECT
        nullif(trim(org_code, ' '), '') AS bare,
        IF(regexp_full_match(bare, '[0-9]{1,7}'), lpad(bare, 8, '0'), bare) AS code,
        *
    FROM staged
)
SELECT
    code AS org_code,
    school_year,
    sum(list_sum(pupils))::BIGINT AS total_enrolled,
    avg(rate) FILTER (lower(trim(stu_grp, ' ')) = 'all students') AS attend_rate
FROM repaired
WHERE code IS NOT NULL AND school_year IS NOT NULL
GROUP BY code, school_year
HAVING total_enrolled IS NOT NULL
