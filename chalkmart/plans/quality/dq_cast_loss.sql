WITH measures(measure) AS (
    VALUES ('grade_cells'), ('attend_rate'), ('cnt_avg_abs'), ('pct_chron_abs_10'),
        ('pct_chron_abs_20'), ('fte_total'), ('ind_value')
),
cells(measure, cell, number) AS (
    SELECT 'grade_cells', unnest(raw_grades), unnest(pupils)::DOUBLE
    FROM staged WHERE subject = 'enrollment'
    UNION ALL
    SELECT
        unnest(['attend_rate', 'cnt_avg_abs', 'pct_chron_abs_10', 'pct_chron_abs_20']),
        unnest([attend_rate, cnt_avg_abs, pct_chron_abs_10, pct_chron_abs_20]),
        unnest([rate, days_absent, chronic_10, chronic_20])
    FROM staged WHERE subject = 'attendance'
    UNION ALL SELECT 'fte_total', fte_total, fte FROM staged WHERE subject = 'staffing'
    UNION ALL SELECT 'ind_value', ind_value, spent FROM staged WHERE subject = 'expenditures'
),
fates AS (
    SELECT measure, CASE
        WHEN trim(coalesce(cell, ''), ' ') = '' THEN 'missing'
        WHEN number IS NOT NULL THEN 'readable'
        WHEN TRY_CAST(
            regexp_extract(translate(cell, ',%', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1)
            AS DECIMAL(18, 2)
        ) IS NOT NULL THEN 'misfit'
        ELSE 'unreadable'
    END AS fate
    FROM cells
)
SELECT
    measure,
    count(*) FILTER (fate = 'missing') AS missing_cells,
    count(*) FILTER (fate = 'readable') AS readable_cells,
    count(*) FILTER (fate = 'misfit') AS misfit_cells,
    count(*) FILTER (fate = 'unreadable') AS unreadable_cells
FROM measures LEFT JOIN fates USING (measure)
GROUP BY measure
