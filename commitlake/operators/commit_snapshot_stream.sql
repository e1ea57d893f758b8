SELECT
{{_raw_columns}},
    snapshot_object
FROM ({{_flat_commits}}) AS flat
