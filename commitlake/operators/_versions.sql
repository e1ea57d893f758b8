-- Raw commit rows that keep their snapshot name and landing time.
SELECT
{{_raw_columns}},
    snapshot_object,
    object_modified_at
FROM ({{_flat_commits}}) AS flat
