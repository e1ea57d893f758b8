SELECT
    day_of_week, commit_hour,
    count(*) AS commits,
    count(*) FILTER (WHERE is_merge_commit) / count(*) AS merge_share,
    CASE WHEN commit_hour BETWEEN 9 AND 17 THEN 'business_hours'
         WHEN commit_hour BETWEEN 18 AND 23 THEN 'evening'
         ELSE 'night_early_morning' END AS time_category,
    CASE WHEN day_of_week IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_category
FROM ({{stg_commits}}) AS stg
GROUP BY day_of_week, commit_hour
