-- The 20 raw commit columns derived from a flattened document.
    commit_sha, author_name, author_email, author_date, committer_name, committer_email,
    committer_date, commit_message, comment_count, source_repository, ingestion_timestamp,
    num_parents, num_parents > 1 AS is_actual_merge,
    CAST(length(commit_message) AS INTEGER) AS message_length,
    contains(lower(commit_message), 'merge') AS is_merge_commit,
    CAST(author_date AS DATE) AS commit_date,
    CAST(hour(author_date) AS INTEGER) AS commit_hour,
    CAST(isodow(author_date) - 1 AS INTEGER) AS day_of_week,
    TIMESTAMP '2024-07-02 00:00:00' AS loaded_at,
    'github_api' AS source
