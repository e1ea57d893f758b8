SELECT run_uuid, experiment, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, status
FROM runs ORDER BY start_time DESC, run_uuid ASC LIMIT 5
