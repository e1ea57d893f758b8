-- The newest landed snapshot object: the current prefix first, the legacy one only if the
-- current has none; greatest modification time, ties to the greatest name.
(SELECT snapshot_object FROM (
    SELECT snapshot_object, object_modified_at FROM commit_docs WHERE starts_with(snapshot_object, 'commits-multi/')
    UNION ALL
    SELECT snapshot_object, object_modified_at FROM commit_docs
    WHERE starts_with(snapshot_object, 'commits/')
      AND NOT EXISTS (SELECT 1 FROM commit_docs WHERE starts_with(snapshot_object, 'commits-multi/'))
) ORDER BY object_modified_at DESC, snapshot_object DESC LIMIT 1)
