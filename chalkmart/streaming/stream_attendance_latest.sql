SELECT
    org_code, school_year, student_group, attend_period, update_id,
    make_timestamp(epoch_us(revised_at)) AS revised_at, is_withdrawn, attend_rate, avg_days_absent,
    pct_chronic_abs_10, pct_chronic_abs_20
FROM current_updates
