-- Features of the raw rows of the newest snapshot (the mart is published in another schema).
WITH commit_docs AS (SELECT * FROM commit_docs WHERE snapshot_object = {{_newest_snapshot}})
SELECT * FROM ({{ml_features}}) AS f
