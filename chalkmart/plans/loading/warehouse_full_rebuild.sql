UNPIVOT (
    SELECT
        (SELECT count(*) FROM years) AS "dim.date",
        (SELECT count(*) FROM orgs) AS "dim.school",
        (SELECT count(*) FROM grades) AS "dim.grade",
        (SELECT count(*) FROM student_groups) AS "dim.student_group",
        (SELECT count(*) FROM job_classes) AS "dim.jobclass",
        (SELECT count(*) FROM enrollment) AS "fact.enrollment",
        (SELECT count(*) FROM attendance) AS "fact.attendance",
        (SELECT count(*) FROM staffing) AS "fact.staffing",
        (SELECT count(*) FROM expenditures) AS "fact.expenditures"
) ON COLUMNS(*) INTO NAME obj VALUE row_count
