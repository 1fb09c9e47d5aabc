SELECT
    subject AS table_name,
    dist_code,
    count(*) AS row_count,
    coalesce(regexp_full_match(dist_code, '[0-9]{8}'), false) AS is_well_formed
FROM staged
WHERE subject IN ('enrollment', 'staffing')
GROUP BY subject, dist_code
