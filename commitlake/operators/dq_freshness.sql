-- Check time equals the load time of the raw rows.
SELECT
    max(loaded_at) AS newest_loaded_at,
    CAST(floor(epoch_us(TIMESTAMP '2024-07-02 00:00:00' - max(loaded_at)) / 86400000000) AS BIGINT) AS age_days,
    CASE WHEN floor(epoch_us(TIMESTAMP '2024-07-02 00:00:00' - max(loaded_at)) / 86400000000) > 1
         THEN 'FAILED' ELSE 'PASSED' END AS status
FROM ({{raw_commits}}) AS raw
