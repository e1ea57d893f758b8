-- The newest landed version per sha; the remaining columns break full ties.
SELECT * EXCLUDE (__rank, object_modified_at) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY commit_sha
        ORDER BY object_modified_at DESC, ingestion_timestamp DESC, comment_count DESC,
                 author_name DESC, author_email DESC, author_date DESC, committer_name DESC, committer_email DESC, committer_date DESC, commit_message DESC, source_repository DESC, num_parents DESC, is_actual_merge DESC, message_length DESC, is_merge_commit DESC, commit_date DESC, commit_hour DESC, day_of_week DESC, loaded_at DESC, source DESC, snapshot_object DESC) AS __rank
    FROM ({{_versions}}) AS v
    WHERE commit_sha IS NOT NULL
) WHERE __rank = 1
