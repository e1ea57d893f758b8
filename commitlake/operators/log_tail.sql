-- The hour before the container's newest entry.
WITH e AS (SELECT * FROM ({{log_reject_late}}) WHERE container_name = 'analytics-postgres')
SELECT * FROM e
WHERE event_time BETWEEN (SELECT max(event_time) FROM e) - INTERVAL 1 HOUR AND (SELECT max(event_time) FROM e)
ORDER BY event_time DESC, arrived_at DESC, message ASC, container_id ASC
LIMIT 1000
