SELECT column_name, raw_value, count(*) AS row_count
FROM uncastable
WHERE raw_value IS NOT NULL
GROUP BY ALL
