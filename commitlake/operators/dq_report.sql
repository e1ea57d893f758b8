SELECT count(*) AS total_checks,
       count(*) FILTER (WHERE status = 'PASSED') AS passed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       round(100.0 * count(*) FILTER (WHERE status = 'PASSED') / count(*), 2) AS success_rate
FROM ({{_gate_status}}) AS g
