WITH RECURSIVE edges AS (
    SELECT DISTINCT lower(trim(author_email, {{_whitespace}})) AS author, author_name AS name
    FROM ({{raw_commits}}) AS raw
    WHERE lower(trim(author_email, {{_whitespace}})) <> '' AND author_name <> ''
),
reach(author, other) AS (
    SELECT DISTINCT author, author FROM edges
    UNION
    SELECT r.author, e2.author FROM reach AS r JOIN edges AS e1 ON e1.author = r.other JOIN edges AS e2 ON e2.name = e1.name
)
SELECT author, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY author
