SELECT
    school_key, date_key, org_code AS dist_code, school_year, ind_cat, ind_subcat, ind_value,
    ind_value_type
FROM expenditures JOIN orgs USING (org_code) JOIN years USING (school_year)
