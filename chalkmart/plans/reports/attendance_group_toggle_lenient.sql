WITH spellings AS (
    SELECT column_name, cell, first(cell) OVER (
        PARTITION BY column_name,
            translate(rtrim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY count(*) DESC, cell
    ) AS preferred
    FROM staged_cells WHERE column_name IN ('org_code', 'stu_grp')
    GROUP BY column_name, cell
),
codes AS (
    SELECT cell AS org_code, preferred AS code FROM spellings WHERE column_name = 'org_code'
),
merged_orgs AS (
    SELECT DISTINCT ON (code) code, org_name, org_type, dist_code
    FROM orgs JOIN codes USING (org_code)
    ORDER BY ALL NULLS FIRST
)
SELECT
    dist_code,
    school_year,
    preferred AS student_group,
    preferred = 'All Students' AS is_all_students,
    count(DISTINCT code) AS schools,
    avg(attend_rate) AS attend_rate,
    avg(pct_chronic_abs_10) AS pct_chronic_abs_10
FROM attendance
JOIN codes USING (org_code)
JOIN merged_orgs USING (code)
JOIN spellings ON column_name = 'stu_grp' AND cell = attendance.student_group
WHERE org_type = 'School'
GROUP BY dist_code, school_year, preferred
