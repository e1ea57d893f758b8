SELECT count(*) AS row_count,
    avg(message_length) AS avg_message_length, avg(message_word_count) AS avg_message_word_count,
    avg(has_issue_ref) AS avg_has_issue_ref, avg(has_pr_ref) AS avg_has_pr_ref,
    avg(hour_of_day) AS avg_hour_of_day, avg(day_of_week) AS avg_day_of_week,
    avg(is_weekend) AS avg_is_weekend, avg(is_business_hours) AS avg_is_business_hours,
    avg(is_company_email) AS avg_is_company_email, avg(has_comments) AS avg_has_comments,
    avg(comment_count) AS avg_comment_count, avg(author_commit_count) AS avg_author_commit_count,
    avg(author_avg_comments) AS avg_author_avg_comments
FROM ({{ml_features}}) AS f
