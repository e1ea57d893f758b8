SELECT source_repository, count(*) AS rows,
       count(*) FILTER (WHERE contains(author, '[bot]@')) AS bot_rows,
       100.0 * count(*) FILTER (WHERE contains(author, '[bot]@')) / count(*) AS bot_pct,
       count(DISTINCT author) FILTER (WHERE contains(author, '[bot]@')) AS bot_authors
FROM (SELECT source_repository, lower(trim(author_email, {{_whitespace}})) AS author FROM ({{raw_commits}}) AS raw)
GROUP BY source_repository
