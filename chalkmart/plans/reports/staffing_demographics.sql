WITH cells AS (
    SELECT
        dist_code, school_year, jobclass_cat, fte,
        unnest(['AIAN', 'AS', 'BAA', 'HL', 'MNHL', 'NHPI', 'WH', 'FE', 'MA']) AS group_code,
        TRY_CAST(regexp_extract(replace(unnest([
            aian_cnt, as_cnt, baa_cnt, hl_cnt, mnhl_cnt, nhpi_cnt, wh_cnt, fe_cnt, ma_cnt
        ]), ',', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(10, 1)) AS staff
    FROM keyed JOIN job_classes USING (jobclass_cat, jobclass)
    WHERE org_type = 'School' AND NOT is_all
)
SELECT
    dist_code,
    school_year,
    jobclass_cat,
    group_code,
    sum(staff)::DECIMAL(20, 1) AS group_fte,
    sum(fte)::DECIMAL(20, 1) AS base_fte,
    CASE WHEN base_fte > 0 THEN group_fte::DOUBLE / base_fte END AS share
FROM cells
WHERE staff IS NOT NULL AND fte IS NOT NULL
GROUP BY dist_code, school_year, jobclass_cat, group_code
