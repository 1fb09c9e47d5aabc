SELECT source_table, code, count(*) AS row_count
FROM (
    SELECT 'stg_' || subject AS source_table, dist_code AS code FROM staged
    UNION ALL SELECT 'access_grants', scope_code FROM access_grants
) ANTI JOIN orgs ON code = org_code
WHERE code IS NOT NULL
GROUP BY ALL
