WITH counts AS (
    SELECT rule_id, count(bad_value) AS fail_count
    FROM valid_rules LEFT JOIN rule_failures USING (rule_id)
    GROUP BY rule_id
)
SELECT
    rule_id,
    check_name,
    fail_count,
    CASE WHEN fail_count = 0 THEN 'PASS' WHEN fail_count > 0 THEN 'FAIL' ELSE 'INVALID' END
        AS pass_fail
FROM dq_rules LEFT JOIN counts USING (rule_id)
