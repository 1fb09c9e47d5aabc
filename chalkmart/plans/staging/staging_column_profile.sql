SELECT
    subject,
    column_name,
    count(staged_cells.subject) AS row_count,
    row_count - count(cell) AS null_count,
    min(cell) AS min_text,
    max(cell) AS max_text,
    count(DISTINCT cell) AS distinct_estimate
FROM staged_columns LEFT JOIN staged_cells USING (subject, column_name)
GROUP BY subject, column_name
