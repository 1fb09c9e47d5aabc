SELECT school_year, sy_label, org_names.*, total_enrolled
FROM org_years JOIN org_names USING (org_code) JOIN years USING (school_year)
