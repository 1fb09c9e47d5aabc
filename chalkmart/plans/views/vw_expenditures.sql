SELECT
    school_year, sy_label, district_name, ind_cat AS category, ind_subcat AS subcategory,
    ind_value AS value, ind_value_type AS value_type
FROM expenditures JOIN org_names USING (org_code) JOIN years USING (school_year)
