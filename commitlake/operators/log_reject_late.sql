SELECT * FROM ({{log_parse}}) AS p WHERE event_time >= arrived_at - INTERVAL 168 HOURS
