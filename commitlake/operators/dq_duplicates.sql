WITH per_key AS (SELECT commit_sha, count(*) AS n FROM ({{raw_commits}}) AS raw GROUP BY commit_sha)
SELECT
    CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count,
    CASE WHEN sum(n) > 0 THEN 100.0 * sum(n - 1) / sum(n) END AS duplicate_percentage,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
    coalesce((SELECT list(commit_sha ORDER BY commit_sha) FROM (
        SELECT commit_sha FROM per_key WHERE n > 1 AND commit_sha IS NOT NULL ORDER BY commit_sha LIMIT 5)), []) AS sample_duplicates,
    CASE WHEN coalesce(sum(n - 1), 0) > 0 THEN 'WARNING' ELSE 'PASSED' END AS status
FROM per_key
