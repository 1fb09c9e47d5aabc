WITH cells AS (
    SELECT false AS is_after, org_code, school_year FROM enrollment
    UNION ALL SELECT true, org_code, school_year FROM refreshed_enrollment
),
shown AS (
    SELECT 'vw_enrollment' AS view_name, * FROM cells
    UNION ALL SELECT DISTINCT 'vw_enrollment_by_school', * FROM cells
    UNION ALL SELECT DISTINCT 'vw_operations_summary', * FROM cells
    UNION ALL SELECT 'vw_attendance', false, org_code, school_year FROM attendance
    UNION ALL SELECT 'vw_attendance', true, org_code, school_year FROM merged_attendance
)
SELECT
    view_name,
    school_year,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after
FROM shown GROUP BY ALL
