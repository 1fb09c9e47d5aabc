WITH points AS (
    SELECT
        org_code,
        school_year,
        avg(spent) FILTER (ind_subcat = 'Total Expenditures' AND spent > 0) / 1000 AS x,
        avg(rate) FILTER (stu_grp = 'All Students' AND rate BETWEEN 0 AND 100) AS y
    FROM keyed WHERE subject IN ('attendance', 'expenditures')
    GROUP BY ALL
)
SELECT
    school_year,
    count(*) AS districts,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM points
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY school_year
