-- The raw rows of the newest snapshot only.
WITH commit_docs AS (SELECT * FROM commit_docs WHERE snapshot_object = {{_newest_snapshot}})
SELECT * FROM ({{raw_commits}}) AS raw
