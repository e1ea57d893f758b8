WITH f AS ({{_features}}), stats AS ({{author_stats}})
SELECT f.*, stats.author_commit_count, stats.author_avg_comments
FROM f LEFT JOIN stats ON f.author_email = stats.author_email
