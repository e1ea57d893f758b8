WITH raw AS ({{raw_commits}}),
checked AS (
    SELECT raw.*, list_filter([
        CASE WHEN coalesce(length(trim(commit_sha, {{_whitespace}})) <> 40, true) THEN 'commit_sha' END,
        CASE WHEN coalesce(length(trim(author_name, {{_whitespace}})) = 0, true) THEN 'author_name' END,
        CASE WHEN coalesce(length(trim(author_email, {{_whitespace}})) = 0, true) THEN 'author_email' END,
        CASE WHEN author_date IS NULL THEN 'author_date' END,
        CASE WHEN coalesce(length(trim(committer_name, {{_whitespace}})) = 0, true) THEN 'committer_name' END,
        CASE WHEN coalesce(length(trim(committer_email, {{_whitespace}})) = 0, true) THEN 'committer_email' END,
        CASE WHEN committer_date IS NULL THEN 'committer_date' END,
        CASE WHEN coalesce(length(trim(commit_message, {{_whitespace}})) = 0, true) THEN 'commit_message' END,
        CASE WHEN coalesce(comment_count < 0, true) THEN 'comment_count' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM raw
)
SELECT * EXCLUDE (violations), len(violations) = 0 AS valid, violations FROM checked
