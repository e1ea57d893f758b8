-- The raw commit table: every landed document, cleaned, one row each.
SELECT
{{_raw_columns}}
FROM ({{_flat_commits}}) AS flat
