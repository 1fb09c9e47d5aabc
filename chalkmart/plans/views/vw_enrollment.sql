SELECT school_year, sy_label, org_names.*, grade_code, grade_label, grade_order, enrolled
FROM enrollment JOIN org_names USING (org_code) JOIN years USING (school_year)
