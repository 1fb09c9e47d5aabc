SELECT school_key, date_key, grade_key, org_code, school_year, grade_code, enrolled
FROM enrollment JOIN orgs USING (org_code) JOIN years USING (school_year)
