WITH records AS (
    SELECT
        subject,
        TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS school_year,
        fields[CASE subject WHEN 'expenditures' THEN 2 WHEN 'attendance' THEN 5 ELSE 4 END]
            AS org_code,
        CASE subject
            WHEN 'enrollment' THEN list_count([
                TRY_CAST(regexp_extract(replace(cell, ',', ''), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
                FOR cell IN fields[8:22]
            ])
            WHEN 'attendance' THEN (fields[8] IS NOT NULL)::INTEGER
            WHEN 'staffing' THEN (fields[7] || fields[8] IS NOT NULL)::INTEGER
            ELSE 1
        END AS fact_rows
    FROM csv_rows WHERE is_record AND NOT is_superseded
),
all_orgs AS (
    SELECT org_code FROM orgs UNION SELECT org_code FROM records WHERE subject <> 'expenditures'
),
counted AS (
    SELECT subject, school_year, 1 AS before, (subject <> 'expenditures')::INTEGER AS after
    FROM facts
    UNION ALL
    SELECT subject, school_year, 0, 1
    FROM keyed SEMI JOIN all_orgs USING (org_code) WHERE subject = 'expenditures'
    UNION ALL
    SELECT subject, school_year, 0, fact_rows
    FROM records SEMI JOIN all_orgs USING (org_code)
    WHERE school_year IS NOT NULL AND fact_rows > 0
)
SELECT subject, school_year, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
FROM counted GROUP BY ALL
