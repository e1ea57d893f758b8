-- The four gate checks over the raw commit rows (threshold 5%, key commit_sha, minimum 10 rows).
SELECT * FROM (
    WITH raw AS ({{raw_commits}}),
    s AS (
        SELECT count(*) AS n,
               count(*) FILTER (WHERE NOT coalesce(regexp_full_match(commit_sha, '[a-f0-9]{40}'), false)) AS bad_sha,
               greatest(count(*) FILTER (WHERE commit_sha IS NULL), count(*) FILTER (WHERE author_name IS NULL),
                        count(*) FILTER (WHERE author_email IS NULL), count(*) FILTER (WHERE author_date IS NULL),
                        count(*) FILTER (WHERE committer_name IS NULL), count(*) FILTER (WHERE committer_email IS NULL),
                        count(*) FILTER (WHERE committer_date IS NULL), count(*) FILTER (WHERE commit_message IS NULL)) AS worst_nulls,
               count(*) - count(DISTINCT coalesce(commit_sha, chr(0) || 'null')) AS dups
        FROM raw
    )
    SELECT 1 AS pos, 'schema_validation' AS "check", CASE WHEN bad_sha > 0 THEN 'FAILED' ELSE 'PASSED' END AS status FROM s
    UNION ALL SELECT 2, 'null_validation', CASE WHEN n > 0 AND worst_nulls / n > 0.05 THEN 'FAILED' ELSE 'PASSED' END FROM s
    UNION ALL SELECT 3, 'duplicate_detection', CASE WHEN dups > 0 THEN 'WARNING' ELSE 'PASSED' END FROM s
    UNION ALL SELECT 4, 'row_count_validation', CASE WHEN n < 10 THEN 'FAILED' ELSE 'PASSED' END FROM s
)
