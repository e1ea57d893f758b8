SELECT source_repository, count(*) AS rows, count(delay_hours) AS dated_rows,
       avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours,
       count(*) FILTER (WHERE delay_hours > 168) AS late_rows
FROM (
    SELECT source_repository,
           epoch_us(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f') - author_date) / 3600000000.0 AS delay_hours
    FROM ({{raw_commits}}) AS raw
)
GROUP BY source_repository
