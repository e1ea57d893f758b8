SELECT source_repository, count(*) AS commits,
       count(*) FILTER (WHERE landings > 1) AS relanded,
       count(*) FILTER (WHERE high > low) AS comment_count_changed,
       CAST(max(landings) AS BIGINT) AS max_landings
FROM (
    SELECT source_repository, commit_sha, count(DISTINCT snapshot_object) AS landings,
           min(comment_count) AS low, max(comment_count) AS high
    FROM ({{_versions}}) AS v
    WHERE commit_sha IS NOT NULL
    GROUP BY source_repository, commit_sha
)
GROUP BY source_repository
