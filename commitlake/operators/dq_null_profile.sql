WITH raw AS ({{raw_commits}}),
counts AS (
    SELECT 'commit_sha' AS column_name, count(*) FILTER (WHERE commit_sha IS NULL) AS null_count, count(*) AS total_rows FROM raw
    UNION ALL SELECT 'author_name', count(*) FILTER (WHERE author_name IS NULL), count(*) FROM raw
    UNION ALL SELECT 'author_email', count(*) FILTER (WHERE author_email IS NULL), count(*) FROM raw
    UNION ALL SELECT 'author_date', count(*) FILTER (WHERE author_date IS NULL), count(*) FROM raw
    UNION ALL SELECT 'committer_name', count(*) FILTER (WHERE committer_name IS NULL), count(*) FROM raw
    UNION ALL SELECT 'committer_email', count(*) FILTER (WHERE committer_email IS NULL), count(*) FROM raw
    UNION ALL SELECT 'committer_date', count(*) FILTER (WHERE committer_date IS NULL), count(*) FROM raw
    UNION ALL SELECT 'commit_message', count(*) FILTER (WHERE commit_message IS NULL), count(*) FROM raw
)
SELECT
    column_name, null_count,
    CASE WHEN total_rows > 0 THEN 100.0 * null_count / total_rows END AS null_percentage,
    total_rows,
    CASE WHEN total_rows > 0 AND null_count / total_rows > 0.05 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM counts
