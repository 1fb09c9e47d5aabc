SELECT
    own_district AS dist_code,
    school_year,
    attend_period,
    count(*) AS schools,
    avg(attend_rate) AS attend_rate
FROM current_updates
WHERE student_group = 'All Students' AND own_type = 'School' AND NOT is_withdrawn
GROUP BY ALL
