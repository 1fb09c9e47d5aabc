SELECT school_year, sy_label, org_names.*, jobclass_cat, jobclass, is_all, fte_total
FROM staffing JOIN org_names USING (org_code) JOIN years USING (school_year)
