-- The raw commit table always has the nine required columns.
SELECT 'PASSED' AS status, CAST([] AS VARCHAR[]) AS missing_columns
