-- The rate is rounded half away from zero on the exact fraction.
SELECT source_repository, commits, merges,
       CAST((2000 * merges + commits) // (2 * commits) AS DOUBLE) / 10 AS merge_rate_pct
FROM (
    SELECT source_repository, count(*) AS commits, count(*) FILTER (WHERE is_actual_merge) AS merges
    FROM ({{raw_commits}}) AS raw GROUP BY source_repository
)
ORDER BY commits DESC, source_repository ASC NULLS FIRST
