WITH active AS (
    SELECT DISTINCT source_repository, date_trunc('month', commit_date) AS month,
           lower(trim(author_email, {{_whitespace}})) AS author
    FROM ({{commit_history_upsert}}) AS h
    WHERE commit_date IS NOT NULL AND lower(trim(author_email, {{_whitespace}})) <> ''
)
SELECT a.source_repository, CAST(a.month AS DATE) AS month, count(*) AS authors,
       count(p.author) AS returning_authors,
       100.0 * count(p.author) / count(*) AS retention_pct
FROM active AS a
LEFT JOIN active AS p
    ON p.source_repository IS NOT DISTINCT FROM a.source_repository
   AND p.author = a.author
   AND p.month = a.month - INTERVAL 1 MONTH
GROUP BY a.source_repository, a.month
