SELECT
    count(*) FILTER (WHERE author_email IS NOT NULL
        AND NOT regexp_full_match(author_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}')) AS invalid_count,
    count(*) AS total_rows,
    CASE WHEN count(*) FILTER (WHERE author_email IS NOT NULL
        AND NOT regexp_full_match(author_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}')) < 10
         THEN 'PASSED' ELSE 'FAILED' END AS status
FROM ({{raw_commits}}) AS raw
