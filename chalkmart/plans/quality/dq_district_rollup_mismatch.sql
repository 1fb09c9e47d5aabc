SELECT
    own_district AS dist_code,
    school_year,
    grade_code,
    (sum(enrolled) FILTER (own_type = 'District'))::BIGINT AS district_enrolled,
    (sum(enrolled) FILTER (own_type = 'School'))::BIGINT AS school_enrolled,
    coalesce(district_enrolled, 0) - coalesce(school_enrolled, 0) AS difference
FROM enrollment
WHERE own_district IS NOT NULL
GROUP BY own_district, school_year, grade_code
HAVING difference <> 0
