SELECT r.run_uuid, timezone('UTC', r.start_time) AS start_time, p.key, p.value
FROM runs AS r JOIN run_params AS p USING (run_uuid)
ORDER BY r.start_time DESC, r.run_uuid, p.key, p.value LIMIT 20
