WITH figures AS (
    SELECT DISTINCT * FROM expenditures WHERE ind_value_type = 'Amount'
)
SELECT
    org_code AS dist_code,
    school_year,
    total.ind_cat AS category,
    total.ind_value AS stated_total,
    sum(detail.ind_value)::DECIMAL(28, 2) AS detail_sum,
    stated_total - detail_sum AS difference,
    count(*) - count(detail.ind_value) AS unreadable_cells
FROM figures AS total JOIN figures AS detail USING (org_code, school_year)
WHERE total.ind_cat IS NOT DISTINCT FROM detail.ind_cat
    AND total.ind_subcat = 'Total Expenditures' AND detail.ind_subcat <> 'Total Expenditures'
GROUP BY org_code, school_year, category, stated_total
HAVING 2 * abs(difference) > count(detail.ind_value) + 1
