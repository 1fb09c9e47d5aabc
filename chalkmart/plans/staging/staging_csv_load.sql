SELECT
    file_id,
    subject,
    CASE
        WHEN is_superseded THEN 'superseded'
        WHEN width IS NULL THEN 'unknown subject'
        WHEN has_header THEN 'loaded'
        ELSE 'bad header'
    END AS status,
    count(line_no) AS data_lines,
    count(*) FILTER (is_record AND NOT is_superseded) AS loaded_rows,
    data_lines - loaded_rows AS rejected_rows
FROM csv_rows
GROUP BY file_id, subject, status
