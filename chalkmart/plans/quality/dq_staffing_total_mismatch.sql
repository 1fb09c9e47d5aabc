WITH figures AS (
    SELECT DISTINCT org_code, school_year, jobclass_key, is_all, fte_total FROM staffing
)
SELECT
    org_code,
    school_year,
    total.fte_total AS stated_total,
    sum(detail.fte_total)::DECIMAL(20, 1) AS detail_sum,
    stated_total - detail_sum AS difference,
    count(*) - count(detail.fte_total) AS unreadable_cells
FROM figures AS total JOIN figures AS detail USING (org_code, school_year)
WHERE total.is_all AND NOT detail.is_all
GROUP BY org_code, school_year, stated_total
HAVING 20 * abs(difference) > count(detail.fte_total) + 1
