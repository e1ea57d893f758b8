SELECT is_merge, commits,
       CAST((20000 * commits + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM (
    SELECT is_merge, count(*) AS commits, sum(count(*)) OVER () AS total
    FROM ({{ml_features}}) AS f GROUP BY is_merge
)
