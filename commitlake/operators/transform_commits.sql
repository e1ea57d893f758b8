SELECT * FROM ({{raw_commits}}) AS raw
