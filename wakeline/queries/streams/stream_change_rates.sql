SELECT
    src_table,
    window_start,
    count(*) FILTER (op = 'I') AS inserts,
    count(*) FILTER (op = 'U') AS updates,
    count(*) FILTER (op = 'D') AS deletes,
    count(*) FILTER (op NOT IN ('I', 'U', 'D')) AS other_ops,
    count(*) FILTER (loaded_at > window_start + INTERVAL 70 MINUTE) AS late_events
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, commit_ts) AS window_start FROM typed_events)
WHERE commit_ts IS NOT NULL
GROUP BY ALL
