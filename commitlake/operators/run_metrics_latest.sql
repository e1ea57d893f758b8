SELECT r.run_uuid, timezone('UTC', r.start_time) AS start_time, m.key, m.step, m.value, timezone('UTC', m.logged_at) AS logged_at
FROM runs AS r JOIN run_metrics AS m USING (run_uuid)
ORDER BY r.start_time DESC, r.run_uuid, m.key, m.step, m.logged_at, m.value LIMIT 20
