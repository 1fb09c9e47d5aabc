SELECT
    make_timestamp(epoch_us(coalesce(revised_at, received_at)))::DATE AS revised_day,
    count(*) AS updates,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS late_updates,
    count(*) FILTER (org_code IS NULL OR stu_grp IS NULL OR school_year IS NULL) AS bad_keys,
    count(*) FILTER (rate NOT BETWEEN 0 AND 100) AS rate_failures,
    count(*) FILTER (chronic_10 NOT BETWEEN 0 AND 100) AS chronic_failures,
    IF(greatest(bad_keys, rate_failures, chronic_failures) = 0, 'PASS', 'FAIL') AS pass_fail
FROM (SELECT DISTINCT ON (update_id) * FROM typed WHERE subject = 'update')
GROUP BY revised_day
