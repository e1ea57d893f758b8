SELECT 'commit_docs' AS table_name, count(*) AS row_count FROM commit_docs
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'repositories', count(*) FROM repositories
UNION ALL SELECT 'runs', count(*) FROM runs
UNION ALL SELECT 'run_params', count(*) FROM run_params
UNION ALL SELECT 'run_metrics', count(*) FROM run_metrics
