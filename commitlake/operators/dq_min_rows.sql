SELECT count(*) AS row_count, 10 AS min_rows, CASE WHEN count(*) < 10 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM ({{raw_commits}}) AS raw
