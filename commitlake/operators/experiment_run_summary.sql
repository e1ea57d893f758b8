WITH latest AS (
    SELECT run_uuid, value FROM (
        SELECT run_uuid, value, row_number() OVER (PARTITION BY run_uuid ORDER BY step DESC, logged_at DESC, value DESC) AS rk
        FROM run_metrics WHERE key = 'test_f1'
    ) WHERE rk = 1
),
scored AS (
    SELECT r.experiment, r.run_uuid, l.value
    FROM runs AS r JOIN latest AS l USING (run_uuid)
    WHERE r.status = 'FINISHED' AND l.value IS NOT NULL AND NOT isnan(l.value)
),
best AS (
    SELECT experiment, run_uuid AS best_run_uuid, value AS best_test_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY value DESC, run_uuid ASC) AS rk FROM scored
    ) WHERE rk = 1
)
SELECT c.experiment, c.runs, c.finished, c.failed, c.running, c.killed, b.best_run_uuid, b.best_test_f1
FROM (
    SELECT experiment, count(*) AS runs,
           count(*) FILTER (WHERE status = 'FINISHED') AS finished, count(*) FILTER (WHERE status = 'FAILED') AS failed,
           count(*) FILTER (WHERE status = 'RUNNING') AS running, count(*) FILTER (WHERE status = 'KILLED') AS killed
    FROM runs GROUP BY experiment
) AS c LEFT JOIN best AS b USING (experiment)
