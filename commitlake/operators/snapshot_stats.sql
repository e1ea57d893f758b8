WITH d AS (
    SELECT snapshot_object, coalesce(source_repository, 'unknown') AS repository,
           coalesce(len(parents), 0) > 1 AS is_merge
    FROM commit_docs
),
groups AS (
    SELECT snapshot_object, repository, count(*) AS commits, count(*) FILTER (WHERE is_merge) AS merge_commits
    FROM d GROUP BY snapshot_object, repository
    UNION ALL
    SELECT snapshot_object, NULL, count(*), count(*) FILTER (WHERE is_merge) FROM d GROUP BY snapshot_object
),
repos AS (SELECT snapshot_object, count(DISTINCT repository) AS repositories FROM d GROUP BY snapshot_object)
SELECT g.snapshot_object, g.repository, g.commits, g.merge_commits, g.commits - g.merge_commits AS regular_commits,
       100.0 * g.merge_commits / g.commits AS merge_pct, r.repositories
FROM groups AS g JOIN repos AS r USING (snapshot_object)
