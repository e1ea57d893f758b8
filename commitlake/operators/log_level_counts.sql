SELECT container_name, level, date_trunc('hour', event_time) AS hour, count(*) AS lines
FROM ({{log_reject_late}}) AS e
GROUP BY ALL
