SELECT subject AS src, sy, count(*) AS n
FROM staged
GROUP BY ALL
ORDER BY ALL NULLS FIRST
