SELECT author_domain, count(*) AS commits, count(DISTINCT author_email) AS emails,
       100.0 * count(*) / (SELECT count(*) FROM ({{raw_commits}})) AS share_pct,
       CAST(coalesce(regexp_matches(author_domain, 'python.org|github.com'), false) AS INTEGER) AS is_company_email
FROM ({{ml_features}}) AS f
GROUP BY author_domain
