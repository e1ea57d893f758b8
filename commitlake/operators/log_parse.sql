WITH r AS ({{log_relabel}}),
j AS (
    SELECT r.*, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS is_object FROM r
)
SELECT container_name, image, container_id, stream, job,
    CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN line END, '$.level') END AS level,
    coalesce(CASE WHEN is_object THEN (SELECT {{_rfc3339}} FROM (SELECT json_extract_string(CASE WHEN is_object THEN line END, '$.time') AS __t)) END,
             arrived_at) AS event_time,
    arrived_at,
    coalesce(CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN line END, '$.message') END, line) AS message
FROM j
