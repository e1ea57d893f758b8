SELECT commit_sha, count(*) AS occurrences
FROM ({{raw_commits}}) AS raw
WHERE commit_sha IS NOT NULL
GROUP BY commit_sha
HAVING count(*) > 1
