SELECT container_name, CAST(event_time AS DATE) AS event_date, count(*) AS entries,
       count(*) FILTER (WHERE lower(level) = 'error') AS errors,
       100.0 * count(*) FILTER (WHERE lower(level) = 'error') / count(*) AS error_pct
FROM ({{log_reject_late}}) AS e
GROUP BY ALL
