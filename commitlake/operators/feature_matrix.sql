SELECT commit_sha,
    [coalesce(CAST(message_length AS DOUBLE), 0), coalesce(CAST(message_word_count AS DOUBLE), 0),
     coalesce(CAST(has_issue_ref AS DOUBLE), 0), coalesce(CAST(has_pr_ref AS DOUBLE), 0),
     coalesce(CAST(hour_of_day AS DOUBLE), 0), coalesce(CAST(day_of_week AS DOUBLE), 0),
     coalesce(CAST(is_weekend AS DOUBLE), 0), coalesce(CAST(is_business_hours AS DOUBLE), 0),
     coalesce(CAST(is_company_email AS DOUBLE), 0), coalesce(CAST(has_comments AS DOUBLE), 0),
     coalesce(CAST(comment_count AS DOUBLE), 0), coalesce(CAST(author_commit_count AS DOUBLE), 0),
     coalesce(CAST(author_avg_comments AS DOUBLE), 0)] AS features,
    CAST(is_merge AS DOUBLE) AS label
FROM ({{ml_features}}) AS f
