WITH amounts AS (
    SELECT
        org_code AS dist_code,
        school_year,
        ind_cat AS category,
        ind_subcat AS subcategory,
        sum(ind_value)::DECIMAL(28, 2) AS amount
    FROM expenditures
    WHERE ind_value_type = 'Amount' AND ind_subcat <> 'Total Expenditures'
        AND ind_cat IS NOT NULL AND ind_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(amount) OVER w > 0 THEN amount::DOUBLE / sum(amount) OVER w END AS share
FROM amounts
WINDOW w AS (PARTITION BY dist_code, school_year, category)
