WITH versions AS (
    SELECT DISTINCT ON (org_code, school_year) org_code, school_year, org_name, org_type, dist_code
    FROM keyed WHERE subject IN ('enrollment', 'attendance', 'staffing')
    ORDER BY ALL NULLS FIRST
),
stretches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY org_code ORDER BY school_year DESC) AS recency,
        recency - row_number() OVER (
            PARTITION BY org_code, org_name, org_type, dist_code ORDER BY school_year DESC
        ) AS stretch
    FROM versions
)
SELECT
    org_code, min(school_year) AS first_year, max(school_year) AS last_year, org_name, org_type,
    dist_code, min(recency) = 1 AS is_current
FROM stretches
GROUP BY org_code, org_name, org_type, dist_code, stretch
