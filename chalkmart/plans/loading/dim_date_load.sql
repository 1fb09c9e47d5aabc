SELECT date_key, school_year, sy_label FROM years
