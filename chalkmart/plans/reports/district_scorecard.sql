WITH districts AS (
    SELECT org_code, school_year, sum(enrolled)::BIGINT AS total_enrolled
    FROM enrollment WHERE own_type = 'District' GROUP BY ALL
),
rates AS (
    SELECT org_code, school_year, avg(attend_rate) AS attend_rate FROM all_students GROUP BY ALL
),
staff AS (
    SELECT org_code, school_year, avg(fte_total) AS fte_total
    FROM staffing WHERE is_all GROUP BY ALL
),
spending AS (
    SELECT org_code AS spender, school_year AS spend_year, avg(ind_value) AS per_pupil_spend
    FROM expenditures WHERE ind_subcat = 'Total Expenditures' AND ind_value IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (spender)
FROM districts
LEFT JOIN rates USING (org_code, school_year)
LEFT JOIN staff USING (org_code, school_year)
ASOF LEFT JOIN spending ON spender = districts.org_code AND districts.school_year >= spend_year
