SELECT subject AS src, coalesce(stu_grp, jobclass_cat) AS subgroup, count(*) AS row_count
FROM staged
WHERE subject IN ('attendance', 'staffing')
GROUP BY ALL
ORDER BY ALL NULLS FIRST
