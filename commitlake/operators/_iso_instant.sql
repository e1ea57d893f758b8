-- Parse text 'yyyy-MM-ddTHH:mm:ss' + 'Z' or '+HH:MM' / '-HH:MM' as a naive UTC timestamp.
CASE WHEN regexp_full_match(__t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN
    try_strptime(substr(__t, 1, 19), '%Y-%m-%dT%H:%M:%S')
    - CASE WHEN substr(__t, 20, 1) = 'Z' THEN INTERVAL 0 SECOND
           ELSE (CASE WHEN substr(__t, 20, 1) = '-' THEN -1 ELSE 1 END)
                * (to_hours(CAST(substr(__t, 21, 2) AS INTEGER)) + to_minutes(CAST(substr(__t, 24, 2) AS INTEGER)))
      END
END
