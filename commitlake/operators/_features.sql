-- Per-row model features over the raw commit rows.
SELECT
    raw.*,
    CAST(len(regexp_extract_all(commit_message,
        '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER)
        AS message_word_count,
    CAST(coalesce(regexp_matches(commit_message, '#\p{Nd}'), false) AS INTEGER) AS has_issue_ref,
    CAST(coalesce(regexp_matches(commit_message, '(?i)PR|pull request'), false) AS INTEGER) AS has_pr_ref,
    CAST(coalesce(contains(lower(commit_message), 'merge'), false) AS INTEGER) AS is_merge,
    CAST(hour(author_date) AS INTEGER) AS hour_of_day,
    CAST(coalesce(day_of_week IN (5, 6), false) AS INTEGER) AS is_weekend,
    CAST(coalesce(hour(author_date) BETWEEN 9 AND 17, false) AS INTEGER) AS is_business_hours,
    nullif(regexp_extract(author_email, '(?s)@(.+)', 1), '') AS author_domain,
    CAST(coalesce(regexp_matches(nullif(regexp_extract(author_email, '(?s)@(.+)', 1), ''),
        'python.org|github.com'), false) AS INTEGER) AS is_company_email,
    CAST(coalesce(comment_count > 0, false) AS INTEGER) AS has_comments
FROM ({{raw_commits}}) AS raw
