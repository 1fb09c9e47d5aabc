SELECT
    subject,
    (SELECT count(*) FROM staged WHERE staged.subject = subjects.subject) AS staging_rows,
    (SELECT count(*) FROM facts WHERE facts.subject = subjects.subject) AS fact_rows
FROM subjects
