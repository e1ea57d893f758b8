SELECT * FROM ({{log_reject_late}}) AS e WHERE container_name = 'analytics-pipeline' AND contains(message, 'ERROR')
