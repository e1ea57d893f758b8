-- Documents of every 200 response whose body is a JSON array, stamped with the landing time
-- 2024-07-02 00:00:00 UTC; missing fields and objects are NULL, values kept as sent.
WITH r AS (
    SELECT repo, body FROM api_responses
    WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
),
e AS (SELECT repo, unnest(json_extract(body, '$[*]')) AS e FROM r)
SELECT
    json_extract_string(e, '$.sha') AS sha,
    CASE WHEN json_type(e, '$.commit') = 'OBJECT' THEN struct_pack(
        author := CASE WHEN json_type(e, '$.commit.author') = 'OBJECT' THEN struct_pack(
            "name" := json_extract_string(e, '$.commit.author.name'),
            email := json_extract_string(e, '$.commit.author.email'),
            "date" := json_extract_string(e, '$.commit.author.date')) END,
        committer := CASE WHEN json_type(e, '$.commit.committer') = 'OBJECT' THEN struct_pack(
            "name" := json_extract_string(e, '$.commit.committer.name'),
            email := json_extract_string(e, '$.commit.committer.email'),
            "date" := json_extract_string(e, '$.commit.committer.date')) END,
        message := json_extract_string(e, '$.commit.message'),
        comment_count := CASE WHEN json_type(e, '$.commit.comment_count') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(json_extract(e, '$.commit.comment_count') AS BIGINT) END) END AS "commit",
    CASE WHEN json_type(e, '$.parents') = 'ARRAY'
         THEN list_transform(json_extract(e, '$.parents[*]'), lambda p: struct_pack(sha := json_extract_string(p, '$.sha'))) END AS parents,
    repo AS source_repository,
    '2024-07-02T00:00:00.000000' AS ingestion_timestamp,
    'commits-multi/2024-07-02/00-00-00.json' AS snapshot_object
FROM e
