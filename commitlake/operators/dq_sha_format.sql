SELECT
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(commit_sha, '[a-f0-9]{40}'), false)) AS invalid_count,
    count(*) AS total_rows,
    CASE WHEN count(*) FILTER (WHERE NOT coalesce(regexp_full_match(commit_sha, '[a-f0-9]{40}'), false)) > 0
         THEN 'FAILED' ELSE 'PASSED' END AS status
FROM ({{raw_commits}}) AS raw
