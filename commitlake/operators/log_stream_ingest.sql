SELECT * FROM ({{log_reject_late}}) AS e
