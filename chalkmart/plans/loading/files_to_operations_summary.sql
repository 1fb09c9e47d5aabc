WITH records AS (
    SELECT
        subject,
        fields,
        TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS school_year
    FROM csv_rows
    WHERE is_record AND NOT is_superseded
),
totals AS (
    SELECT
        fields[4] AS org_code,
        school_year,
        sum(list_sum([
            TRY_CAST(regexp_extract(replace(cell, ',', ''), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
            FOR cell IN fields[8:22]
        ]))::BIGINT AS total_enrolled
    FROM records WHERE subject = 'enrollment' GROUP BY ALL
),
rates AS (
    SELECT
        fields[5] AS org_code,
        school_year,
        avg(TRY_CAST(
            regexp_extract(
                replace(fields[9], '%', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1
            ) AS DECIMAL(5, 2)
        )) AS attend_rate
    FROM records WHERE subject = 'attendance' AND fields[8] = 'All Students' GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN rates USING (org_code, school_year)
WHERE org_code IS NOT NULL AND school_year IS NOT NULL AND total_enrolled IS NOT NULL
