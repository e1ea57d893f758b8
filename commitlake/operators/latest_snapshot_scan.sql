SELECT sha, "commit", parents, source_repository, ingestion_timestamp, snapshot_object,
       timezone('UTC', object_modified_at) AS object_modified_at
FROM commit_docs WHERE snapshot_object = {{_newest_snapshot}}
