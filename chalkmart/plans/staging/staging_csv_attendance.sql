SELECT
    file_id, line_no, fields[1] AS sy, fields[2] AS attend_period, fields[3] AS dist_code,
    fields[4] AS dist_name, fields[5] AS org_code, fields[6] AS org_name, fields[7] AS org_type,
    fields[8] AS stu_grp, fields[9] AS attend_rate, fields[10] AS cnt_avg_abs,
    fields[11] AS pct_abs_10_days, fields[12] AS pct_chron_abs_10, fields[13] AS pct_chron_abs_20,
    fields[14] AS pct_unexc_10_days, fields[15] AS district_and_school
FROM csv_rows
WHERE subject = 'attendance' AND is_record AND NOT is_superseded
