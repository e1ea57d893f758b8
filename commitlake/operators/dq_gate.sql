SELECT "check", status, status <> 'FAILED' AS passed FROM ({{_gate_status}}) AS g
