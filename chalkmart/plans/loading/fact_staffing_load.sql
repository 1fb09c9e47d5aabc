SELECT school_key, date_key, jobclass_key, org_code, school_year, jobclass_cat, jobclass, fte_total
FROM staffing JOIN orgs USING (org_code) JOIN years USING (school_year)
