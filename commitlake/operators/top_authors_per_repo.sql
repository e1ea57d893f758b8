SELECT source_repository, CAST(rank AS INTEGER) AS rank, author, commits, merges FROM (
    SELECT source_repository, author, commits, merges,
           row_number() OVER (PARTITION BY source_repository ORDER BY commits DESC, author ASC) AS rank
    FROM (
        SELECT source_repository, lower(trim(author_email, {{_whitespace}})) AS author,
               count(*) AS commits, count(*) FILTER (WHERE is_actual_merge) AS merges
        FROM ({{commit_history_upsert}}) AS h
        GROUP BY ALL
    ) WHERE author <> ''
) WHERE rank <= 10
