WITH upserted AS (
    SELECT DISTINCT ON (org_code) org_code, org_name, org_type, dist_code, dist_name
    FROM delivered WHERE subject <> 'expenditures' AND org_code IS NOT NULL
    ORDER BY ALL NULLS FIRST
)
SELECT
    coalesce(
        o.school_key,
        (SELECT count(*) FROM orgs)
        + row_number() OVER (PARTITION BY o.school_key ORDER BY org_code)
    ) AS school_key,
    u.*,
    CASE
        WHEN o.school_key IS NULL THEN 'new'
        WHEN [u.org_name, u.org_type, u.dist_code, u.dist_name]
            IS DISTINCT FROM [o.org_name, o.org_type, o.dist_code, o.dist_name] THEN 'changed'
        ELSE 'unchanged'
    END AS change_type
FROM upserted AS u LEFT JOIN orgs AS o USING (org_code)
