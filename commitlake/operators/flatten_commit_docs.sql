-- Nested documents as named columns, values untouched.
SELECT
    sha AS commit_sha,
    d."commit".author."name" AS author_name,
    d."commit".author.email AS author_email,
    d."commit".author."date" AS author_date,
    d."commit".committer."name" AS committer_name,
    d."commit".committer.email AS committer_email,
    d."commit".committer."date" AS committer_date,
    d."commit".message AS commit_message,
    d."commit".comment_count AS comment_count,
    source_repository,
    ingestion_timestamp,
    CAST(coalesce(len(parents), 0) AS INTEGER) AS num_parents,
    coalesce(len(parents), 0) > 1 AS is_actual_merge
FROM commit_docs AS d
