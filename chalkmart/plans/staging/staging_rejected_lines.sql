SELECT
    file_id,
    line_no,
    subject,
    CASE
        WHEN is_superseded THEN 'superseded'
        WHEN width IS NULL THEN 'unknown subject'
        WHEN NOT has_header THEN 'bad header'
        WHEN regexp_full_match(line_text, ' *') THEN 'blank line'
        WHEN len(fields) IS DISTINCT FROM width THEN 'malformed record'
    END AS reason,
    line_text
FROM csv_files JOIN landing_lines USING (file_id) JOIN csv_lines USING (file_id, line_no)
WHERE reason IS NOT NULL
