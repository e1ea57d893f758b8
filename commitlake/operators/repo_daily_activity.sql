SELECT source_repository, commit_date, count(*) AS commits, count(*) FILTER (WHERE is_actual_merge) AS merges,
       count(DISTINCT lower(trim(author_email, {{_whitespace}}))) AS authors,
       CAST(sum(comment_count) AS BIGINT) AS comments
FROM ({{commit_history_upsert}}) AS h
GROUP BY source_repository, commit_date
