SELECT
    commit_date, commit_hour, day_of_week,
    count(*) AS commits_count,
    count(*) FILTER (WHERE is_merge_commit) AS merge_commits_count,
    avg(message_length) AS avg_message_length,
    avg(comment_count) AS avg_comments
FROM ({{stg_commits}}) AS stg
GROUP BY commit_date, commit_hour, day_of_week
