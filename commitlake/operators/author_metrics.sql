SELECT
    author_email,
    author_name,
    count(*) AS total_commits,
    count(*) FILTER (WHERE is_merge_commit) AS merge_commits,
    avg(message_length) AS avg_message_length,
    avg(comment_count) AS avg_comments,
    min(author_date) AS first_commit_date,
    max(author_date) AS last_commit_date,
    count(DISTINCT commit_date) AS active_days
FROM ({{stg_commits}}) AS stg
GROUP BY author_email, author_name
