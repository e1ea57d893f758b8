SELECT
    count(*) AS total_commits,
    count(*) FILTER (WHERE is_actual_merge) AS merge_commits,
    count(*) - count(*) FILTER (WHERE is_actual_merge) AS regular_commits,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_actual_merge) / count(*) END AS merge_pct,
    CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(*) FILTER (WHERE is_actual_merge)) / count(*) END AS regular_pct
FROM ({{raw_commits}}) AS raw
