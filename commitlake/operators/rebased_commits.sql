SELECT source_repository, count(gap_days) AS dated_rows,
       count(*) FILTER (WHERE gap_days > 30) AS rebased_rows,
       max(gap_days) AS max_gap_days
FROM (
    SELECT source_repository, epoch_us(committer_date - author_date) / 86400000000.0 AS gap_days
    FROM ({{raw_commits}}) AS raw
)
GROUP BY source_repository
