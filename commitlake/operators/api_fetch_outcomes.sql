WITH r AS (
    SELECT repo, http_status, body,
           coalesce(http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS ok
    FROM api_responses
)
SELECT repo, count(*) AS requests,
    count(*) FILTER (WHERE ok) AS succeeded,
    count(*) FILTER (WHERE http_status = 200 AND NOT ok) AS unparseable,
    count(*) FILTER (WHERE http_status = 403) AS rate_limited,
    count(*) FILTER (WHERE http_status = 404) AS not_found,
    count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
    count(*) FILTER (WHERE http_status NOT IN (200, 403, 404) AND NOT http_status BETWEEN 500 AND 599) AS other_errors,
    CAST(coalesce(sum(coalesce(json_array_length(CASE WHEN ok THEN body END), 0)), 0) AS BIGINT) AS commits
FROM r GROUP BY repo
