-- RFC 3339 text (date, T, time, optional fraction, Z or offset) as a naive UTC timestamp.
CASE WHEN regexp_full_match(__t, '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN
    try_strptime(substr(__t, 1, 10) || ' ' || substr(__t, 12, 8), '%Y-%m-%d %H:%M:%S')
    + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(__t, '\.(\d+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
    - CASE WHEN upper(right(__t, 1)) = 'Z' THEN INTERVAL 0 SECOND
           ELSE (CASE WHEN substr(right(__t, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                * (to_hours(CAST(substr(right(__t, 5), 1, 2) AS INTEGER)) + to_minutes(CAST(right(__t, 2) AS INTEGER)))
      END
END
