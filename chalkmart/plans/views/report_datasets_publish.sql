UNPIVOT (
    SELECT
        (SELECT count(*) FROM enrollment) AS vw_enrollment,
        (SELECT count(*) FROM org_years) AS vw_enrollment_by_school,
        (SELECT count(*) FROM attendance) AS vw_attendance,
        (SELECT count(*) FROM staffing) AS vw_staffing,
        (SELECT count(*) FROM expenditures) AS vw_expenditures,
        (SELECT count(*) FROM org_years) AS vw_operations_summary,
        4::BIGINT AS vw_dq_rowcounts,
        4::BIGINT AS vw_dq_coverage,
        7::BIGINT AS vw_dq_checks,
        (SELECT count(*) FROM enrollment WHERE enrolled < 0)
        + (SELECT count(*) FROM attendance WHERE attend_rate NOT BETWEEN 0 AND 100)
        + (SELECT count(*) FROM staffing WHERE fte_total < 0) AS vw_dq_flagged
) ON COLUMNS(*) INTO NAME dataset VALUE row_count
