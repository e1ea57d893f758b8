-- Landed documents flattened and cleaned, with their snapshot name and landing time.
SELECT
        sha AS commit_sha,
        trim(coalesce(d."commit".author."name", ''), {{_whitespace}}) AS author_name,
        trim(coalesce(d."commit".author.email, ''), {{_whitespace}}) AS author_email,
        (SELECT {{_iso_instant}} FROM (SELECT d."commit".author."date" AS __t)) AS author_date,
        trim(coalesce(d."commit".committer."name", ''), {{_whitespace}}) AS committer_name,
        trim(coalesce(d."commit".committer.email, ''), {{_whitespace}}) AS committer_email,
        (SELECT {{_iso_instant}} FROM (SELECT d."commit".committer."date" AS __t)) AS committer_date,
        trim(coalesce(d."commit".message, ''), {{_whitespace}}) AS commit_message,
        CAST(coalesce(d."commit".comment_count, 0) AS BIGINT) AS comment_count,
        source_repository,
        ingestion_timestamp,
        CAST(coalesce(len(parents), 0) AS INTEGER) AS num_parents,
        snapshot_object,
        timezone('UTC', object_modified_at) AS object_modified_at
    FROM commit_docs AS d
