SELECT
    CASE WHEN starts_with(container_name, '/') THEN substr(container_name, 2) END AS container_name,
    image, container_id, stream, 'docker' AS job, timezone('UTC', arrived_at) AS arrived_at, line
FROM log_lines
WHERE regexp_matches(container_name, 'analytics|platform|pipeline|dbt|mlflow|postgres|minio|grafana|loki|promtail')
