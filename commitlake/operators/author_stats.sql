SELECT author_email, count(commit_sha) AS author_commit_count, avg(comment_count) AS author_avg_comments
FROM ({{raw_commits}}) AS raw
WHERE author_email IS NOT NULL
GROUP BY author_email
