-- The cleaned relations that all plain SQL statements build on.
-- A number is extracted by its grammar first; text that doesn't match gives '' and so null.
WITH
subjects(subject) AS (
    VALUES ('enrollment'), ('attendance'), ('staffing'), ('expenditures')
),
delivered AS NOT MATERIALIZED (
    SELECT 'enrollment' AS subject, * FROM stg_enrollment
    UNION ALL BY NAME SELECT 'attendance' AS subject, * FROM stg_attendance
    UNION ALL BY NAME SELECT 'staffing' AS subject, * FROM stg_staffing
    UNION ALL BY NAME SELECT 'expenditures' AS subject, dist_code AS org_code, *
    FROM stg_expenditures
    UNION ALL BY NAME SELECT 'release' AS subject, * FROM enrollment_releases
    UNION ALL BY NAME SELECT 'update' AS subject, * FROM attendance_updates
),
typed AS NOT MATERIALIZED (
    SELECT
        *,
        '^ *([+-]?[0-9]+) *$' AS whole,
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$' AS fraction,
        TRY_CAST(regexp_extract(sy, whole, 1) AS INTEGER) AS school_year,
        TRY_CAST(regexp_extract(replace(total_cnt, ',', ''), whole, 1) AS INTEGER) AS stated_total,
        [
            pk_cnt, k_cnt, g1_cnt, g2_cnt, g3_cnt, g4_cnt, g5_cnt, g6_cnt, g7_cnt, g8_cnt, g9_cnt,
            g10_cnt, g11_cnt, g12_cnt, sp_cnt
        ] AS raw_grades,
        [
            TRY_CAST(regexp_extract(replace(cell, ',', ''), whole, 1) AS INTEGER)
            FOR cell IN raw_grades
        ] AS pupils,
        TRY_CAST(regexp_extract(replace(attend_rate, '%', ''), fraction, 1) AS DECIMAL(5, 2))
            AS rate,
        TRY_CAST(regexp_extract(replace(cnt_avg_abs, ',', ''), fraction, 1) AS DECIMAL(6, 2))
            AS days_absent,
        TRY_CAST(regexp_extract(replace(pct_chron_abs_10, '%', ''), fraction, 1) AS DECIMAL(5, 2))
            AS chronic_10,
        TRY_CAST(regexp_extract(replace(pct_chron_abs_20, '%', ''), fraction, 1) AS DECIMAL(5, 2))
            AS chronic_20,
        TRY_CAST(regexp_extract(replace(fte_total, ',', ''), fraction, 1) AS DECIMAL(10, 1))
            AS fte,
        TRY_CAST(regexp_extract(replace(ind_value, ',', ''), fraction, 1) AS DECIMAL(18, 2))
            AS spent
    FROM delivered
),
staged AS NOT MATERIALIZED (
    SELECT * FROM typed WHERE subject NOT IN ('release', 'update')
),
keyed AS NOT MATERIALIZED (
    SELECT * FROM typed WHERE org_code IS NOT NULL AND school_year IS NOT NULL
),
staged_columns AS (
    SELECT 'enrollment' AS subject, column_name FROM (DESCRIBE stg_enrollment)
    UNION ALL SELECT 'attendance', column_name FROM (DESCRIBE stg_attendance)
    UNION ALL SELECT 'staffing', column_name FROM (DESCRIBE stg_staffing)
    UNION ALL SELECT 'expenditures', column_name FROM (DESCRIBE stg_expenditures)
),
staged_cells AS (
    SELECT 'enrollment' AS subject, *
    FROM stg_enrollment UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'attendance', *
    FROM stg_attendance UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'staffing', *
    FROM stg_staffing UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'expenditures', *
    FROM stg_expenditures UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
),
uncastable AS (
    SELECT subject, 'total_cnt' AS column_name, total_cnt AS raw_value FROM staged
    WHERE TRY_CAST(regexp_extract(total_cnt, whole, 1) AS INTEGER) IS NULL
    UNION ALL SELECT subject, 'attend_rate', attend_rate FROM staged
    WHERE TRY_CAST(regexp_extract(attend_rate, fraction, 1) AS DECIMAL(10, 2)) IS NULL
    UNION ALL SELECT subject, 'fte_total', fte_total FROM staged
    WHERE TRY_CAST(regexp_extract(fte_total, fraction, 1) AS DECIMAL(10, 2)) IS NULL
    UNION ALL SELECT subject, 'ind_value', ind_value FROM staged
    WHERE TRY_CAST(regexp_extract(ind_value, fraction, 1) AS DECIMAL(18, 2)) IS NULL
),
years AS (
    SELECT
        row_number() OVER (ORDER BY school_year) AS date_key,
        school_year,
        format('{}-{}', school_year::BIGINT - 1, school_year) AS sy_label
    FROM staged WHERE school_year IS NOT NULL GROUP BY school_year
),
orgs AS (
    SELECT row_number() OVER (ORDER BY org_code) AS school_key, *
    FROM (
        SELECT DISTINCT ON (org_code) org_code, org_name, org_type, dist_code, dist_name
        FROM staged WHERE subject <> 'expenditures' AND org_code IS NOT NULL
        ORDER BY ALL NULLS FIRST
    )
),
org_names AS (
    SELECT org_code, org_name AS school_name, org_type, dist_name AS district_name FROM orgs
),
schools AS (
    SELECT org_code, org_name AS school_name, dist_code FROM orgs WHERE org_type = 'School'
),
grades AS (
    SELECT row_number() OVER (ORDER BY grade_code) AS grade_key, *
    FROM (
        VALUES (0, 'PK', 'Pre-K'), (1, 'K', 'Kindergarten')
        UNION ALL SELECT (n + 1)::INTEGER, 'G' || n, 'Grade ' || n FROM range(1, 13) AS numbers(n)
        UNION ALL VALUES (14, 'SP', 'Special/Ungraded')
    ) AS ladder(grade_order, grade_code, grade_label)
),
student_groups AS (
    SELECT
        row_number() OVER (ORDER BY stu_grp) AS student_group_key,
        stu_grp AS student_group,
        stu_grp = 'All Students' AS is_all_students
    FROM stg_attendance WHERE stu_grp IS NOT NULL GROUP BY stu_grp
),
job_classes AS (
    SELECT
        row_number() OVER (ORDER BY jobclass_cat, jobclass) AS jobclass_key,
        jobclass_cat,
        jobclass,
        (jobclass_cat, jobclass) = ('All', 'All') AS is_all
    FROM stg_staffing WHERE jobclass_cat || jobclass IS NOT NULL GROUP BY jobclass_cat, jobclass
),
grade_rows AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT
            subject, org_code, school_year, org_type AS own_type, dist_code AS own_district,
            released_at, unnest(range(15))::INTEGER AS grade_order, unnest(pupils) AS enrolled
        FROM keyed WHERE subject IN ('enrollment', 'release')
    ) JOIN grades USING (grade_order)
    WHERE enrolled IS NOT NULL
),
enrollment AS (
    SELECT * FROM grade_rows WHERE subject = 'enrollment'
),
attendance_rows AS NOT MATERIALIZED (
    SELECT
        subject, org_code, school_year, stu_grp AS student_group, attend_period,
        org_type AS own_type, dist_code AS own_district, update_id, revised_at,
        coalesce(is_withdrawn, false) AS is_withdrawn, rate AS attend_rate,
        days_absent AS avg_days_absent, chronic_10 AS pct_chronic_abs_10,
        chronic_20 AS pct_chronic_abs_20
    FROM keyed WHERE stu_grp IS NOT NULL
),
attendance AS (
    SELECT * FROM attendance_rows WHERE subject = 'attendance'
),
all_students AS (
    SELECT * FROM attendance WHERE student_group = 'All Students'
),
staffing AS (
    SELECT org_code, school_year, job_classes.*, fte AS fte_total
    FROM keyed JOIN job_classes USING (jobclass_cat, jobclass)
),
expenditures AS (
    SELECT org_code, school_year, ind_cat, ind_subcat, spent AS ind_value, ind_value_type
    FROM keyed SEMI JOIN orgs USING (org_code) WHERE subject = 'expenditures'
),
facts AS (
    SELECT subject, school_year FROM enrollment
    UNION ALL SELECT subject, school_year FROM attendance
    UNION ALL SELECT 'staffing', school_year FROM staffing
    UNION ALL SELECT 'expenditures', school_year FROM expenditures
),
org_years AS (
    SELECT * FROM (
        SELECT org_code, school_year, sum(enrolled)::BIGINT AS total_enrolled
        FROM enrollment GROUP BY ALL
    ) LEFT JOIN (
        SELECT org_code, school_year, avg(COLUMNS('attend_rate|avg_days_absent|abs_10'))
        FROM all_students GROUP BY ALL
    ) USING (org_code, school_year)
),
latest_releases AS (
    SELECT school_year, max(released_at) AS released_at
    FROM typed WHERE subject = 'release' AND school_year IS NOT NULL GROUP BY ALL
),
refreshed_enrollment AS (
    SELECT * FROM enrollment ANTI JOIN latest_releases USING (school_year)
    UNION ALL SELECT * FROM grade_rows SEMI JOIN latest_releases USING (school_year, released_at)
),
current_updates AS (
    SELECT DISTINCT ON (org_code, school_year, student_group, attend_period) *
    FROM attendance_rows WHERE subject = 'update'
    ORDER BY revised_at DESC NULLS LAST, update_id DESC
),
merged_attendance AS (
    SELECT * FROM attendance AS a ANTI JOIN current_updates AS u
        ON a.org_code = u.org_code AND a.school_year = u.school_year
        AND a.student_group = u.student_group
        AND a.attend_period IS NOT DISTINCT FROM u.attend_period
    UNION ALL SELECT * FROM current_updates WHERE NOT is_withdrawn
),
valid_rules AS (
    SELECT * FROM dq_rules AS r SEMI JOIN staged_columns USING (subject, column_name)
    WHERE filter_column IS NULL OR filter_column IN (
        SELECT column_name FROM staged_columns AS c WHERE c.subject = r.subject
    )
),
rule_failures AS (
    SELECT
        rule_id, cells ->> 'sy' AS sy,
        cells ->> IF(subject = 'expenditures', 'dist_code', 'org_code') AS org_code,
        cells ->> column_name AS raw_value,
        TRY_CAST(
            regexp_extract(
                translate(raw_value, ',%', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1
            ) AS DECIMAL(18, 2)
        ) AS bad_value
    FROM (
        SELECT 'enrollment' AS subject, to_json(t) AS cells FROM stg_enrollment AS t
        UNION ALL SELECT 'attendance', to_json(t) FROM stg_attendance AS t
        UNION ALL SELECT 'staffing', to_json(t) FROM stg_staffing AS t
        UNION ALL SELECT 'expenditures', to_json(t) FROM stg_expenditures AS t
    ) JOIN valid_rules USING (subject)
    WHERE (filter_column IS NULL OR (cells ->> filter_column) = filter_text)
        AND (IF(min_exclusive, bad_value <= min_value, bad_value < min_value)
            OR bad_value > max_value)
),
csv_lines AS (
    SELECT file_id, line_no, CASE
        WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(text, ',("([^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM (
        SELECT *, ',' || IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text)
            AS text
        FROM landing_lines
    )
),
csv_files AS (
    SELECT
        f.*,
        len(names) AS width,
        coalesce([lower(field) FOR field IN header.fields] = names, false) AS has_header,
        f.file_id < max(f.file_id) OVER (PARTITION BY file_name) AS is_superseded
    FROM landing_files AS f
    LEFT JOIN (
        SELECT subject, list(column_name) AS names FROM staged_columns GROUP BY ALL
    ) USING (subject)
    LEFT JOIN csv_lines AS header ON header.file_id = f.file_id AND header.line_no = 1
),
csv_rows AS (
    SELECT *, has_header AND coalesce(len(fields) = width, false) AS is_record
    FROM csv_files LEFT JOIN (SELECT * FROM csv_lines WHERE line_no > 1) USING (file_id)
)
