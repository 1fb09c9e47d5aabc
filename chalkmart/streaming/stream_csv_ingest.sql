SELECT
    subject,
    make_timestamp(epoch_us(received_at))::DATE AS received_day,
    count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) FILTER (NOT has_header) AS refused_files,
    count(line_no) FILTER (is_record) AS loaded_rows,
    count(line_no) FILTER (NOT is_record) AS rejected_rows
FROM csv_rows
GROUP BY ALL
